-- uses: counted
SELECT * FROM counted
QUALIFY count(*) OVER (PARTITION BY user_id) >= 5 AND rating_id = max(rating_id) OVER (PARTITION BY user_id)

-- uses: raw_accepted
SELECT user_id, recipe_id, line_id, rating
FROM raw_accepted
QUALIFY row_number() OVER (PARTITION BY user_id, recipe_id ORDER BY line_id DESC) = 1

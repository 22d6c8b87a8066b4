-- uses: counted
SELECT *, n_co_ratings / nullif(sum(n_co_ratings) OVER (), 0) AS share
FROM (SELECT user_id, count(*) AS n_rated, n_rated * (n_rated - 1) // 2 AS n_co_ratings FROM counted GROUP BY 1)
ORDER BY n_rated DESC, user_id
LIMIT 20

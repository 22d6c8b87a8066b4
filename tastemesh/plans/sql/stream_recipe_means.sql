-- uses: counted
SELECT recipe_id, count(*) AS n_ratings, avg(rating) AS mean_rating, sum(rating ** 2) AS squared_norm
FROM counted GROUP BY 1

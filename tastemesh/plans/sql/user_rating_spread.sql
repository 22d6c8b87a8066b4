-- uses: counted
SELECT user_id, count(*) AS n_rated, (SELECT count(DISTINCT recipe_id) FROM counted) - count(*) AS n_unrated,
    avg(rating) AS mean_rating, if(var_pop(rating) < 1e-9, 0, var_pop(rating)) AS rating_variance
FROM counted
GROUP BY 1

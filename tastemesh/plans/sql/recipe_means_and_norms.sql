-- uses: matrix=counted, entries
SELECT recipe_id, count(*) AS n_ratings, sum(rating) AS rating_sum, avg(rating) AS mean_rating,
    sum(rating ** 2) AS squared_norm, if(sum(centred ** 2) < 1e-9, 0, sum(centred ** 2)) AS centred_squared_norm
FROM entries
GROUP BY 1

-- uses: usable
SELECT user_id, recipe_id, max(rating_id) AS rating_id, arg_max(rating, rating_id) AS rating,
    count(DISTINCT rating_id) AS n_versions
FROM usable
GROUP BY 1, 2

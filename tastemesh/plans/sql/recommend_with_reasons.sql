-- uses: matrix=counted, two_nearest_rated
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, recipe_id)::INT AS place,
    recipe_id, prediction, because_of
FROM (
    SELECT user_id, recipe_id, sum(cosine * rating) / sum(cosine) AS prediction,
        arg_min(neighbour_id, place) AS because_of
    FROM two_nearest_rated WHERE cosine > 1e-9 GROUP BY 1, 2
)
QUALIFY place <= 5

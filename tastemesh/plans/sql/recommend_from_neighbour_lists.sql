-- uses: matrix=counted, links
WITH lists AS (
    SELECT * FROM links
    WHERE cosine > 1e-9
    QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY round(cosine, 9) DESC, neighbour_id) <= 20
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, recipe_id)::INT AS place,
    recipe_id, prediction
FROM (
    SELECT user_id, neighbour_id AS recipe_id, sum(cosine * rating) / sum(cosine) AS prediction
    FROM matrix JOIN lists USING (recipe_id) GROUP BY 1, 2
) ANTI JOIN matrix USING (user_id, recipe_id)
QUALIFY place <= 5

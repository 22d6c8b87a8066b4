-- uses: matrix=merged, links
WITH lists AS (
    SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY round(cosine, 9) DESC, neighbour_id)::INT AS place
    FROM links WHERE cosine > 1e-9 QUALIFY place <= 20
), best AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, recipe_id)::INT AS place
    FROM (
        SELECT user_id, neighbour_id AS recipe_id, sum(cosine * rating) / sum(cosine) AS prediction
        FROM matrix JOIN lists USING (recipe_id) GROUP BY 1, 2
    ) ANTI JOIN matrix USING (user_id, recipe_id)
    QUALIFY place <= 5
)
SELECT 'neighbour' AS row_kind, recipe_id AS owner_id, place, neighbour_id AS recipe_id, cosine AS score FROM lists
UNION ALL
SELECT 'recommendation', user_id, place, recipe_id, prediction FROM best

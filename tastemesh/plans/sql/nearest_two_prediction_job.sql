-- uses: matrix=raw_counted, links, target_gaps
WITH known AS (
    SELECT DISTINCT recipe_id FROM matrix
), nearest AS (
    SELECT recipe_id, neighbour_id, coalesce(cosine, 0) AS weight
    FROM (SELECT a.recipe_id, b.recipe_id AS neighbour_id FROM known a JOIN known b ON a.recipe_id <> b.recipe_id)
    LEFT JOIN links USING (recipe_id, neighbour_id)
    QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY round(weight, 9) + 0 DESC, neighbour_id) <= 2
), sums AS (
    SELECT g.user_id, g.recipe_id, sum(weight * coalesce(rating, 0)) AS weighted, sum(weight) AS divisor
    FROM target_gaps g JOIN nearest n USING (recipe_id)
    LEFT JOIN matrix m ON m.user_id = g.user_id AND m.recipe_id = n.neighbour_id
    GROUP BY 1, 2
)
SELECT user_id, recipe_id,
    CASE WHEN abs(divisor) >= 1e-9 AND abs(weighted / divisor) >= 1e-9 THEN weighted / divisor ELSE 0 END AS prediction
FROM target_gaps LEFT JOIN sums USING (user_id, recipe_id)

-- uses: matrix=counted, links
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT recipe_id, neighbour_id FROM links WHERE round(raw, 9) >= 0.5
), reached(recipe_id, origin) AS (
    SELECT DISTINCT recipe_id, recipe_id FROM matrix
    UNION
    SELECT neighbour_id, origin FROM reached JOIN strong USING (recipe_id) WHERE origin < neighbour_id
)
SELECT recipe_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY 1

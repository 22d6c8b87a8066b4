-- uses: matrix=counted, links
WITH others AS (
    SELECT DISTINCT recipe_id,
        (SELECT recipe_id FROM matrix GROUP BY 1 ORDER BY count(*) DESC, recipe_id LIMIT 1) AS neighbour_id
    FROM matrix
)
SELECT recipe_id, neighbour_id AS probe_id, coalesce(n_common, 0) AS n_common,
    if(abs(cosine) >= 1e-9, cosine, 0) AS similarity, if(abs(1 - similarity) < 1e-9, 0, 1 - similarity) AS distance
FROM others LEFT JOIN links USING (recipe_id, neighbour_id)
WHERE recipe_id <> neighbour_id

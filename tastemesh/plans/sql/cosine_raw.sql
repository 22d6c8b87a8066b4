-- uses: matrix=counted, links
SELECT recipe_id AS recipe_a, neighbour_id AS recipe_b, n_common, raw AS similarity,
    if(1 - raw < 1e-9, 0, 1 - raw) AS distance
FROM links
WHERE recipe_id < neighbour_id

-- uses: matrix=merged, links
SELECT recipe_id AS recipe_a, neighbour_id AS recipe_b, n_common, raw AS similarity
FROM links WHERE recipe_id < neighbour_id

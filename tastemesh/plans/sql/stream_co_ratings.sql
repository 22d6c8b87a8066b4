-- uses: matrix=counted, links
SELECT recipe_id AS recipe_a, neighbour_id AS recipe_b, n_common, dot_product FROM links WHERE recipe_id < neighbour_id

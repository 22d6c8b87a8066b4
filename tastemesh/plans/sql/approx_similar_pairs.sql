-- uses: matrix=counted, links
SELECT recipe_id AS recipe_a, neighbour_id AS recipe_b, raw AS similarity
FROM links
WHERE recipe_id < neighbour_id AND round(raw, 9) >= 0.8

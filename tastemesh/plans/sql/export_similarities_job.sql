-- uses: matrix=raw_counted, links
SELECT recipe_id AS recipe_a, neighbour_id AS recipe_b, if(abs(damped) < 1e-9, 0, damped) AS similarity
FROM links WHERE recipe_id < neighbour_id

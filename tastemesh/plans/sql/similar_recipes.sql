-- uses: matrix=counted, links
SELECT recipe_id, row_number() OVER (PARTITION BY recipe_id ORDER BY round(raw, 9) DESC, neighbour_id)::INT AS place,
    neighbour_id, raw AS similarity
FROM links
QUALIFY place <= 5

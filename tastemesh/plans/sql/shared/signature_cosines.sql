-- uses: links, sides
WITH sketches AS (
    SELECT recipe_id, list(side::DOUBLE ORDER BY plane) AS v, sum(abs(side)) AS n FROM sides WHERE plane < 20 GROUP BY 1
)
SELECT l.recipe_id AS recipe_a, l.neighbour_id AS recipe_b, raw AS exact_cosine,
    coalesce(list_dot_product(a.v, b.v) / nullif(sqrt(a.n * b.n), 0), 0) AS signature_cosine
FROM links l JOIN sketches a ON a.recipe_id = l.recipe_id JOIN sketches b ON b.recipe_id = l.neighbour_id
WHERE l.recipe_id < l.neighbour_id

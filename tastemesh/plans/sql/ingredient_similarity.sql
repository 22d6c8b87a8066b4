-- uses: ingredient_sets
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY recipe_id) AS n FROM ingredient_sets)
SELECT a.recipe_id AS recipe_a, b.recipe_id AS recipe_b, count(*) AS n_common, n_common / sqrt(a.n * b.n) AS similarity
FROM sized a JOIN sized b USING (ingredient)
WHERE a.recipe_id < b.recipe_id
GROUP BY a.recipe_id, b.recipe_id, a.n, b.n
HAVING 25 * n_common * n_common >= 16 * a.n * b.n

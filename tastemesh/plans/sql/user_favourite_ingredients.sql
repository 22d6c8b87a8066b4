-- uses: matrix=counted, entries, ingredient_sets
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(affinity, 9) DESC, ingredient)::INT AS place,
    ingredient, affinity, n_recipes
FROM (
    SELECT user_id, ingredient, sum(centred) AS affinity, count(*) AS n_recipes
    FROM entries JOIN ingredient_sets USING (recipe_id) GROUP BY 1, 2
)
WHERE affinity > 1e-9
QUALIFY place <= 5

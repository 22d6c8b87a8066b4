-- uses: indexed_accepted
SELECT recipe_id, item_id, count(*) AS n_lines,
    count(*) OVER (PARTITION BY recipe_id) AS n_items, count(*) OVER (PARTITION BY item_id) AS n_recipes
FROM indexed_accepted
GROUP BY 1, 2
QUALIFY n_items > 1 OR n_recipes > 1

-- uses: counted
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT recipe_id) AS n_recipes,
    n_ratings / nullif(n_users * n_recipes, 0) AS density, n_recipes * (n_recipes - 1) // 2 AS n_all_pairs,
    (SELECT count(*) FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.recipe_id < b.recipe_id)
        AS n_co_ratings
FROM counted

-- uses: counted, targets, standardised
WITH compared AS (
    SELECT user_id, n.recipe_id, rating,
        list_dot_product(n.scores, r.scores) / nullif(sqrt(n.squared_scores * r.squared_scores), 0) AS cosine
    FROM counted JOIN targets USING (user_id) JOIN standardised r USING (recipe_id),
        (SELECT * FROM standardised ANTI JOIN counted USING (recipe_id)) n
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, recipe_id)::INT AS place,
    recipe_id, prediction
FROM (
    SELECT user_id, recipe_id, sum(cosine * rating) / sum(cosine) AS prediction
    FROM compared WHERE cosine > 1e-9 GROUP BY 1, 2
)
QUALIFY place <= 5

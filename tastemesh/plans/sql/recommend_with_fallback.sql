-- uses: matrix=counted, target_predictions, target_gaps
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY round(prediction, 9) DESC NULLS LAST, if(prediction IS NULL, n, 0) DESC, recipe_id
    )::INT AS place,
    recipe_id, prediction, if(prediction IS NULL, 'popular', 'predicted') AS origin
FROM target_gaps
JOIN (SELECT recipe_id, count(*) AS n FROM matrix GROUP BY 1) USING (recipe_id)
LEFT JOIN target_predictions USING (user_id, recipe_id)
QUALIFY place <= 5

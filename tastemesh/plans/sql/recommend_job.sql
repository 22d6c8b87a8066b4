-- uses: matrix=raw_counted, target_evidence
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, recipe_id)::INT AS place,
    recipe_id, prediction
FROM (
    SELECT user_id, recipe_id, sum(damped * rating) / sum(damped) AS prediction
    FROM target_evidence WHERE damped > 1e-9 GROUP BY 1, 2
)
QUALIFY place <= 5

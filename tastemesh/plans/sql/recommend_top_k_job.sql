-- uses: matrix=raw_counted, target_evidence
WITH nearest AS (
    SELECT * FROM target_evidence
    WHERE damped > 1e-9
    QUALIFY row_number() OVER (PARTITION BY user_id, recipe_id ORDER BY round(damped, 9) DESC, neighbour_id) <= 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, recipe_id)::INT AS place,
    recipe_id, prediction
FROM (SELECT user_id, recipe_id, sum(damped * rating) / sum(damped) AS prediction FROM nearest GROUP BY 1, 2)
QUALIFY place <= 5

-- uses: matrix=raw_counted, known_evidence
SELECT user_id, recipe_id, sum((damped + 1) * rating) / sum(damped + 1) AS prediction, truth,
    if(abs(prediction - truth) < 1e-6, 0, (prediction - truth) ** 2) AS squared_error
FROM known_evidence
WHERE (damped + 1) / 2 > 1e-9
GROUP BY user_id, recipe_id, truth

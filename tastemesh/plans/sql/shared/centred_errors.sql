-- uses: known_evidence
SELECT user_id, recipe_id, count(*) AS n_neighbours, sum(cosine * rating) / sum(cosine) AS prediction, truth,
    if(abs(prediction - truth) < 1e-6, 0, abs(prediction - truth)) AS abs_error
FROM known_evidence
WHERE cosine > 1e-9
GROUP BY user_id, recipe_id, truth

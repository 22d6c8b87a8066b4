-- uses: target_evidence
SELECT user_id, recipe_id, count(*) AS n_neighbours, sum(cosine * rating) / sum(cosine) AS prediction
FROM target_evidence
WHERE cosine > 1e-9
GROUP BY 1, 2

-- uses: known_evidence
SELECT user_id, recipe_id, abs(sum(raw * rating) / sum(raw) - max(truth)) AS gap, if(gap < 1e-6, 0, gap) AS error
FROM known_evidence
WHERE raw > 1e-9
GROUP BY 1, 2

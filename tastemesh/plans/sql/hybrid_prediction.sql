-- uses: matrix=counted, entries, standardised
WITH described AS (
    SELECT user_id, recipe_id, rating, centred, scores, sqrt(centred_norm ** 2 + coalesce(squared_scores, 0)) AS length
    FROM entries LEFT JOIN standardised USING (recipe_id)
), evidence AS (
    SELECT user_id, a.recipe_id, a.rating AS truth, b.rating,
        (
            sum(a.centred * b.centred) OVER (PARTITION BY a.recipe_id, b.recipe_id)
            + coalesce(list_dot_product(a.scores, b.scores), 0)
        ) / nullif(a.length * b.length, 0) AS cosine
    FROM described a JOIN described b USING (user_id)
    WHERE a.recipe_id <> b.recipe_id
)
SELECT user_id, recipe_id, sum(cosine * rating) / sum(cosine) AS prediction, truth,
    if(abs(prediction - truth) < 1e-6, 0, abs(prediction - truth)) AS abs_error
FROM evidence
WHERE cosine > 1e-9
GROUP BY user_id, recipe_id, truth

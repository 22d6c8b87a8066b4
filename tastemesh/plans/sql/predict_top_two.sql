-- uses: matrix=counted, two_nearest_rated
SELECT user_id, recipe_id,
    CASE
        WHEN abs(sum(cosine)) < 1e-9 THEN NULL
        WHEN abs(sum(cosine * rating) / sum(cosine)) < 1e-9 THEN 0
        ELSE sum(cosine * rating) / sum(cosine)
    END AS prediction
FROM two_nearest_rated
GROUP BY 1, 2

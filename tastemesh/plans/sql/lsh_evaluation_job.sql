-- uses: matrix=indexed_counted, known_evidence, signed_links
WITH errors AS (
    SELECT user_id, recipe_id, abs(sum(e.raw * rating) / sum(e.raw) - max(truth)) AS gap,
        if(gap < 1e-6, 0, gap) AS error
    FROM known_evidence e JOIN signed_links USING (recipe_id, neighbour_id)
    WHERE e.raw > 1e-9 AND raw_a[1:20] = raw_b[1:20]
    GROUP BY 1, 2
)
SELECT user_id, count(*) AS n_rated, count(error) AS n_predicted, sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM matrix LEFT JOIN errors USING (user_id, recipe_id)
GROUP BY 1

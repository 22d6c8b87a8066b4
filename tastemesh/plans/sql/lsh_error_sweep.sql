-- uses: matrix=counted, known_evidence, signed_links
WITH tried(n_planes) AS (
    VALUES (5), (10), (15), (20)
), errors AS (
    SELECT n_planes, abs(sum(e.cosine * rating) / sum(e.cosine) - max(truth)) AS gap, if(gap < 1e-6, 0, gap) AS error
    FROM known_evidence e JOIN signed_links USING (recipe_id, neighbour_id), tried
    WHERE e.cosine > 1e-9 AND centred_a[1:n_planes] = centred_b[1:n_planes]
    GROUP BY n_planes, user_id, recipe_id
)
SELECT n_planes, count(error) AS n_predicted, sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM tried LEFT JOIN errors USING (n_planes)
GROUP BY 1

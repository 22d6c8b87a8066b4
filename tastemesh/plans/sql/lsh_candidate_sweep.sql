-- uses: matrix=counted, signatures
WITH tried(n_planes) AS (VALUES (5), (10), (15), (20), (25), (30))
SELECT n_planes, count(n) AS n_buckets, coalesce(max(n), 0) AS largest_bucket,
    coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_candidates,
    n_candidates / nullif(sum(n) * (sum(n) - 1) / 2, 0) AS candidate_share
FROM tried
LEFT JOIN (SELECT n_planes, count(*) AS n FROM tried, signatures GROUP BY n_planes, signature[1:n_planes])
    USING (n_planes)
GROUP BY 1

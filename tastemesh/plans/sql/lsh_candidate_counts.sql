-- uses: matrix=counted, signatures
WITH bandings AS (
    SELECT n_bands, 20 // n_bands AS width FROM unnest([1, 2, 3, 4, 5, 10]) b(n_bands)
), buckets AS (
    SELECT n_bands, recipe_id, plane, substr(signature[1:20], plane + 1, width) AS band_key
    FROM signatures, bandings, range(20) p(plane)
    WHERE plane % width = 0
), pairs AS (
    SELECT n_bands, count(*) AS n_shared
    FROM buckets a JOIN buckets b USING (n_bands, plane, band_key)
    WHERE a.recipe_id < b.recipe_id
    GROUP BY n_bands, a.recipe_id, b.recipe_id
)
SELECT n_bands, coalesce(sum(n_shared), 0)::BIGINT AS n_collisions, count(n_shared) AS n_candidates,
    (SELECT count(*) * (count(*) - 1) // 2 FROM signatures) AS n_all_pairs
FROM bandings LEFT JOIN pairs USING (n_bands)
GROUP BY 1

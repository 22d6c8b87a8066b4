-- uses: matrix=counted, signatures
WITH buckets AS (
    SELECT recipe_id, band, substr(signature, band * 20 + 1, 20) AS band_key FROM signatures, range(3) b(band)
)
SELECT a.recipe_id AS recipe_a, b.recipe_id AS recipe_b, count(*) AS n_bands
FROM buckets a JOIN buckets b USING (band, band_key)
WHERE a.recipe_id < b.recipe_id
GROUP BY 1, 2

-- uses: matrix=counted, signatures
SELECT recipe_id, band::INT AS band, substr(signature[1:20], band * 6 + 1, 6) AS band_key,
    count(*) OVER (PARTITION BY band, band_key) AS bucket_size
FROM signatures, range(4) bands(band)

-- uses: sides
SELECT recipe_id,
    string_agg(substr('-0+', side + 2, 1), '' ORDER BY plane) AS signature,
    string_agg(substr('-0+', centred_side + 2, 1), '' ORDER BY plane) AS centred_signature
FROM sides
GROUP BY 1

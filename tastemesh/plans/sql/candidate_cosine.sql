-- uses: matrix=counted, signed_links
SELECT recipe_id AS recipe_a, neighbour_id AS recipe_b, if(abs(cosine) < 1e-9, 0, cosine) AS similarity
FROM signed_links
WHERE recipe_id < neighbour_id AND (centred_a[1:10] = centred_b[1:10] OR centred_a[11:20] = centred_b[11:20])

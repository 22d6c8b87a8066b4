-- uses: matrix=counted, links
SELECT recipe_id AS recipe_a, neighbour_id AS recipe_b, if(abs(cosine) < 1e-9, 0, cosine) AS similarity,
    if(abs(damped) < 1e-9, 0, damped) AS damped_similarity, if((damped + 1) / 2 < 1e-9, 0, (damped + 1) / 2) AS rescaled
FROM links
WHERE recipe_id < neighbour_id

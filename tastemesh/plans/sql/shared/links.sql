-- uses: entries
-- Every ordered pair of co-rated recipes with its raw, centred and damped centred cosine.
SELECT a.recipe_id, b.recipe_id AS neighbour_id, count(*) AS n_common, sum(a.rating * b.rating) AS dot_product,
    coalesce(sum(a.rating * b.rating) / nullif(max(a.norm * b.norm), 0), 0) AS raw,
    coalesce(sum(a.centred * b.centred) / nullif(max(a.centred_norm * b.centred_norm), 0), 0) AS cosine,
    sum(a.centred * b.centred) / (0.000001 + max(a.centred_norm * b.centred_norm)) AS damped
FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.recipe_id <> b.recipe_id
GROUP BY 1, 2

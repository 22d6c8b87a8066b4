-- uses: matrix=counted, signature_cosines
SELECT recipe_a, recipe_b, if(exact_cosine < 1e-9, 0, exact_cosine) AS exact_cosine, signature_cosine,
    if(gap < 1e-9, 0, gap) AS abs_error, if(abs(implied) < 1e-9, 0, implied) AS estimate
FROM (
    SELECT *, abs(exact_cosine - signature_cosine) AS gap, cos(pi() * (1 - signature_cosine) / 2) AS implied
    FROM signature_cosines
)

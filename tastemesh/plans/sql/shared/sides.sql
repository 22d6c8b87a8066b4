-- uses: entries, planes
SELECT recipe_id, plane,
    (CASE WHEN abs(sum(rating * plane_sign)) > 1e-9 THEN sign(sum(rating * plane_sign)) ELSE 0 END)::INT AS side,
    (CASE WHEN abs(sum(centred * plane_sign)) > 1e-9
        THEN sign(sum(centred * plane_sign)) ELSE 0 END)::INT AS centred_side
FROM entries JOIN planes USING (user_id)
GROUP BY 1, 2

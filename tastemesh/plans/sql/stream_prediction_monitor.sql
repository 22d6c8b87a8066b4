-- uses: matrix=counted, links
SELECT change_id, c.user_id, c.recipe_id, truth, sum(cosine * rating) / sum(cosine) AS prediction,
    if(abs(prediction - truth) < 1e-6, 0, abs(prediction - truth)) AS abs_error
FROM (
    SELECT DISTINCT change_id, user_id, recipe_id, rating AS truth
    FROM rating_changes
    WHERE change_kind = 'set' AND user_id IS NOT NULL AND recipe_id IS NOT NULL AND isfinite(rating) AND rating >= 0
) c
LEFT JOIN matrix m USING (user_id)
LEFT JOIN (SELECT * FROM links WHERE cosine > 1e-9) l ON l.recipe_id = c.recipe_id AND l.neighbour_id = m.recipe_id
GROUP BY 1, 2, 3, 4

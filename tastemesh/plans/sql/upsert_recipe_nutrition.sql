-- uses: nourished, measured_nutrition
SELECT recipe_id, unnest(range(1, 8))::INT AS feature, unnest(coalesce(m.nutrition, s.nutrition)) AS amount,
    CASE WHEN m.nutrition IS NULL THEN 'kept' WHEN s.nutrition IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM nourished s
FULL JOIN (SELECT recipe_id, arg_max(nutrition, line_id) AS nutrition FROM measured_nutrition GROUP BY 1) m
    USING (recipe_id)

-- uses: indexed_ratings, measured_nutrition
SELECT 'nutrition' AS profile, user_id, recipe_id, rating, [rating] || nutrition AS v
FROM (SELECT user_id, recipe_id, arg_max(rating, line_id) AS rating FROM indexed_ratings GROUP BY 1, 2)
JOIN (SELECT recipe_id, arg_max(nutrition, line_id) AS nutrition FROM measured_nutrition GROUP BY 1) USING (recipe_id)

-- uses: measured_nutrition
SELECT line_id, recipe_id, unnest(range(1, 8))::INT AS feature, unnest(nutrition) AS amount FROM measured_nutrition

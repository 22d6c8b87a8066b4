-- uses: counted, date_codes, nourished
SELECT 'user' AS row_kind, user_id AS row_id, recipe_id, rating AS amount FROM counted
UNION ALL
SELECT 'date', 2, recipe_id, code FROM date_codes SEMI JOIN counted USING (recipe_id)
UNION ALL
SELECT 'nutrition', unnest(range(1, 8)), recipe_id, unnest(nutrition) FROM nourished SEMI JOIN counted USING (recipe_id)

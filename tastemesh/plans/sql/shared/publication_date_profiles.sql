-- uses: counted, date_codes
SELECT 'date' AS profile, user_id, recipe_id, rating, [rating, code] AS v FROM counted JOIN date_codes USING (recipe_id)

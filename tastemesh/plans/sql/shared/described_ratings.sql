-- uses: counted, date_codes, nourished
SELECT user_id, recipe_id, rating, code, nutrition
FROM counted JOIN date_codes USING (recipe_id) JOIN nourished USING (recipe_id)

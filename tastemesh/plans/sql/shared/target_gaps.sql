-- uses: targets
SELECT * FROM (SELECT * FROM targets, (SELECT DISTINCT recipe_id FROM matrix))
ANTI JOIN matrix USING (user_id, recipe_id)

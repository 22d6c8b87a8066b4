-- uses: ingredient_mentions
SELECT * FROM ingredient_mentions WHERE recipe_id IS NOT NULL

-- uses: raw_fields
SELECT * FROM raw_fields WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND rating IS NOT NULL

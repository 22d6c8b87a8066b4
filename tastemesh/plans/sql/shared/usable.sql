-- Rows of the log with both ids and a finite rating that is not negative.
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND isfinite(rating) AND rating >= 0

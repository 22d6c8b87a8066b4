SELECT * FROM recipes
WHERE len(nutrition) = 7 AND len([amount FOR amount IN nutrition IF isfinite(amount)]) = 7

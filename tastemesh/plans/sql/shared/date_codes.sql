SELECT recipe_id, (year(submitted) * 1000 + month(submitted) * 32 + day(submitted))::DOUBLE AS code
FROM recipes
WHERE submitted IS NOT NULL

SELECT DISTINCT *
FROM (SELECT recipe_id, unnest(string_split(ingredient_ids[2:-2], ', ')) AS ingredient FROM recipe_ingredients)
WHERE ingredient <> ''

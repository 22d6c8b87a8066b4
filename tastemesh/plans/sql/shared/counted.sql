-- uses: usable
-- The newest usable rating per user and recipe.
SELECT user_id, recipe_id, rating_id, rating, rated_at
FROM usable
QUALIFY row_number() OVER (PARTITION BY user_id, recipe_id ORDER BY rating_id DESC) = 1

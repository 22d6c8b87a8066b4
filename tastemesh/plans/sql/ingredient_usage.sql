-- uses: counted, ingredient_sets
SELECT ingredient, count(DISTINCT recipe_id) AS n_recipes, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM ingredient_sets LEFT JOIN counted USING (recipe_id)
GROUP BY 1

-- uses: described_ratings
SELECT 'date' AS profile, user_id, recipe_id, rating, [rating, code] AS v FROM described_ratings
UNION ALL
SELECT 'nutrition', user_id, recipe_id, rating, [rating] || nutrition FROM described_ratings

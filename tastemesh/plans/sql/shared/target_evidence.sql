-- uses: links, targets
-- The links from a target user's unrated recipes to their rated ones.
SELECT m.user_id, m.rating, l.*
FROM matrix m JOIN targets USING (user_id) JOIN links l ON l.neighbour_id = m.recipe_id
WHERE NOT EXISTS (SELECT 1 FROM matrix o WHERE o.user_id = m.user_id AND o.recipe_id = l.recipe_id)

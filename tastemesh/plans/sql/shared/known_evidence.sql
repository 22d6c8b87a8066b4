-- uses: links
-- Each rating beside each other rating of the same user, with the link between their recipes.
WITH both_rated AS MATERIALIZED (
    SELECT a.user_id, a.recipe_id, b.recipe_id AS neighbour_id, a.rating AS truth, b.rating
    FROM matrix a JOIN matrix b USING (user_id)
)
SELECT * FROM both_rated JOIN links USING (recipe_id, neighbour_id)

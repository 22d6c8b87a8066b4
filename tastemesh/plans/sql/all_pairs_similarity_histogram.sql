-- uses: matrix=counted, links
WITH known AS (SELECT DISTINCT recipe_id FROM matrix)
SELECT floor(round(10 * coalesce(cosine, 0), 8))::INT AS tenth, count(*) AS n_pairs, count(cosine) AS n_co_rated
FROM (SELECT a.recipe_id, b.recipe_id AS neighbour_id FROM known a JOIN known b ON a.recipe_id < b.recipe_id)
LEFT JOIN links USING (recipe_id, neighbour_id)
GROUP BY 1

-- uses: matrix=counted, signatures
SELECT recipe_id, n_ratings, signature[1:20] AS signature
FROM signatures JOIN (SELECT recipe_id, count(*) AS n_ratings FROM matrix GROUP BY 1) USING (recipe_id)

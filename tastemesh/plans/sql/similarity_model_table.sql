-- uses: matrix=counted, links
SELECT recipe_id, count(cosine) AS n_neighbours, coalesce(sum(cosine), 0) AS similarity_sum,
    max(cosine) AS best_similarity
FROM (SELECT DISTINCT recipe_id FROM matrix) LEFT JOIN (SELECT * FROM links WHERE cosine > 1e-9) USING (recipe_id)
GROUP BY 1

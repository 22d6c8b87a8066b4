-- uses: matrix=training_split, links
WITH asked AS (
    SELECT * FROM split_counted WHERE split_name <> 'train'
), errors AS (
    SELECT a.split_name, a.user_id, a.recipe_id, abs(sum(cosine * m.rating) / sum(cosine) - max(a.rating)) AS gap,
        if(gap < 1e-6, 0, gap) AS error
    FROM asked a JOIN matrix m USING (user_id)
    JOIN links l ON l.recipe_id = a.recipe_id AND l.neighbour_id = m.recipe_id
    WHERE cosine > 1e-9
    GROUP BY 1, 2, 3
)
SELECT split_name, count(*) AS n_ratings, count(error) AS n_predicted, sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM asked LEFT JOIN errors USING (split_name, user_id, recipe_id)
GROUP BY 1

-- uses: matrix=indexed_counted, raw_errors
SELECT user_id, count(*) AS n_rated, (SELECT count(DISTINCT recipe_id) FROM matrix) - count(*) AS n_unrated,
    count(error) AS n_predicted, sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM matrix LEFT JOIN raw_errors USING (user_id, recipe_id)
GROUP BY 1

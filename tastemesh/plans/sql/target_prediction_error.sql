-- uses: matrix=counted, centred_errors, targets
SELECT user_id, count(*) AS n_rated, count(abs_error) AS n_predicted,
    sqrt(avg(abs_error ** 2)) AS rmse, avg(abs_error) AS mae
FROM matrix JOIN targets USING (user_id) LEFT JOIN centred_errors USING (user_id, recipe_id)
GROUP BY 1

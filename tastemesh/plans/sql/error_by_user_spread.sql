-- uses: matrix=counted, raw_errors
SELECT spread, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings, count(error) AS n_predicted,
    sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM matrix
JOIN (SELECT user_id, least(ceil(max(rating) - min(rating)), 5)::INT AS spread FROM matrix GROUP BY 1) USING (user_id)
LEFT JOIN raw_errors USING (user_id, recipe_id)
GROUP BY 1

-- uses: profile_predictions
SELECT user_id, count(*) AS n_rated, count(abs_error) AS n_predicted, sqrt(avg(abs_error ** 2)) AS rmse,
    avg(abs_error) AS mae
FROM profiles LEFT JOIN profile_predictions USING (user_id, recipe_id)
GROUP BY 1

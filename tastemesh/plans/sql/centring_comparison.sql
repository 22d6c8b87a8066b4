-- uses: matrix=counted, raw_errors, centred_errors
SELECT 'uncentred' AS variant, (SELECT count(*) FROM matrix) AS n_ratings, count(*) AS n_predicted,
    sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM raw_errors
UNION ALL
SELECT 'centred', (SELECT count(*) FROM matrix), count(*), sqrt(avg(abs_error ** 2)), avg(abs_error) FROM centred_errors

-- uses: matrix=described_ratings, profiles=described_profiles, raw_errors, profile_predictions
SELECT profile, (SELECT count(*) FROM matrix) AS n_ratings, count(error) AS n_predicted,
    sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM (VALUES ('ratings'), ('date'), ('nutrition')) tried(profile)
LEFT JOIN (
    SELECT 'ratings' AS profile, error FROM raw_errors UNION ALL SELECT profile, abs_error FROM profile_predictions
) USING (profile)
GROUP BY 1

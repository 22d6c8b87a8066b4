-- uses: matrix=indexed_counted, signature_cosines
SELECT count(*) AS n_pairs, sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM (SELECT abs(exact_cosine - signature_cosine) AS gap, if(gap < 1e-6, 0, gap) AS error FROM signature_cosines)

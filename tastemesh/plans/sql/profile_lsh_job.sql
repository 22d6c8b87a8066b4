-- uses: counted, date_codes, nourished
WITH vectors AS (
    SELECT 'date' AS profile, user_id, recipe_id, rating, [rating, code] AS v, [user_id::VARCHAR, 'date'] AS labels
    FROM counted JOIN date_codes USING (recipe_id)
    UNION ALL
    SELECT 'nutrition', user_id, recipe_id, rating, [rating] || nutrition,
        [user_id::VARCHAR] || ['nutrition' || n FOR n IN range(1, 8)]
    FROM counted JOIN nourished USING (recipe_id)
), sides AS (
    SELECT profile, user_id, recipe_id, plane, sum(if(md5(label || ':' || plane || ':42')[1] < '8', x, -x)) AS side
    FROM (SELECT *, unnest(v) AS x, unnest(labels) AS label FROM vectors), range(20) p(plane)
    GROUP BY ALL
), signed AS (
    SELECT * FROM vectors JOIN (
        SELECT profile, user_id, recipe_id, list(if(abs(side) > 1e-9, sign(side), 0) ORDER BY plane) AS signs
        FROM sides GROUP BY ALL
    ) USING (profile, user_id, recipe_id)
), compared AS (
    SELECT a.profile, a.user_id, a.recipe_id, a.rating AS truth, b.rating,
        list_dot_product(a.v, b.v) / nullif(sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)), 0) AS cosine,
        CASE WHEN a.recipe_id <> b.recipe_id AND cosine > 1e-9 THEN cosine END AS weight
    FROM signed a JOIN signed b USING (profile, user_id, signs)
), errors AS (
    SELECT profile, user_id, count(*) - 1 AS n_partners, abs(sum(weight * rating) / sum(weight) - max(truth)) AS gap,
        if(gap < 1e-6, 0, gap) AS error
    FROM compared GROUP BY profile, user_id, recipe_id
)
SELECT profile, user_id, count(*) AS n_rated, (sum(n_partners) // 2)::BIGINT AS n_candidates,
    count(error) AS n_predicted, sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae
FROM errors
GROUP BY 1, 2

-- uses: usable
WITH dated AS (
    SELECT *, date_trunc('quarter', rated_at)::DATE AS own_quarter FROM usable WHERE rated_at IS NOT NULL
), tests AS (
    SELECT own_quarter AS quarter_start, user_id, recipe_id, arg_max(rating, rating_id) AS truth FROM dated GROUP BY ALL
), history AS (
    SELECT quarter_start, user_id, recipe_id, arg_max(rating, rating_id) AS rating
    FROM dated JOIN (SELECT DISTINCT quarter_start FROM tests) ON own_quarter < quarter_start
    GROUP BY ALL
), units AS (
    SELECT *, centred / nullif(sqrt(sum(centred ** 2) OVER (PARTITION BY quarter_start, recipe_id)), 0) AS unit
    FROM (
        SELECT *, if(min(rating) OVER own = max(rating) OVER own, 0, rating - avg(rating) OVER own) AS centred
        FROM history WINDOW own AS (PARTITION BY quarter_start, recipe_id)
    )
), cosines AS (
    SELECT quarter_start, a.recipe_id, b.recipe_id AS neighbour_id, sum(a.unit * b.unit) AS cosine
    FROM units a JOIN units b USING (quarter_start, user_id)
    WHERE a.recipe_id <> b.recipe_id
    GROUP BY ALL
), weighed AS (
    SELECT t.*, h.rating, CASE WHEN cosine > 1e-9 THEN cosine END AS weight
    FROM tests t LEFT JOIN history h USING (quarter_start, user_id)
    LEFT JOIN cosines c ON (c.quarter_start, c.recipe_id, c.neighbour_id) = (t.quarter_start, t.recipe_id, h.recipe_id)
), errors AS (
    SELECT quarter_start, abs(sum(weight * rating) / sum(weight) - truth) AS gap, abs(avg(rating) - truth) AS plain_gap,
        if(gap < 1e-6, 0, gap) AS error, if(plain_gap < 1e-6, 0, plain_gap) AS plain_error
    FROM weighed GROUP BY quarter_start, user_id, recipe_id, truth
)
SELECT quarter_start, (SELECT count(*) FROM history h WHERE h.quarter_start = errors.quarter_start) AS n_history,
    count(*) AS n_tests, count(error) AS n_predicted, sqrt(avg(error ** 2)) AS rmse, avg(error) AS mae,
    sqrt(avg(plain_error ** 2) FILTER (error IS NOT NULL)) AS baseline_rmse
FROM errors
GROUP BY 1

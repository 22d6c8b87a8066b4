SELECT rated_at::DATE AS rated_on, count(*) AS n_events, count(*) FILTER (is_usable) AS n_usable,
    count(*) FILTER (received_at > rated_at + INTERVAL 24 HOUR) AS n_late, avg(rating) FILTER (is_usable) AS mean_rating
FROM (
    SELECT DISTINCT ON (rating_id) *,
        user_id IS NOT NULL AND recipe_id IS NOT NULL AND isfinite(rating) AND rating >= 0 AS is_usable
    FROM ratings
)
WHERE rated_at IS NOT NULL
GROUP BY 1

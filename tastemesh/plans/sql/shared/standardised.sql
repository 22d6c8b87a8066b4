-- uses: nourished
SELECT recipe_id, list(score ORDER BY feature) AS scores, sum(score * score) AS squared_scores
FROM (
    SELECT recipe_id, feature,
        coalesce((amount - avg(amount) OVER w) / nullif(stddev_pop(amount) OVER w, 0), 0) AS score
    FROM (SELECT recipe_id, unnest(range(7)) AS feature, unnest(nutrition) AS amount FROM nourished)
    WINDOW w AS (PARTITION BY feature)
)
GROUP BY 1

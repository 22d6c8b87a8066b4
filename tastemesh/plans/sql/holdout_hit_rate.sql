-- uses: matrix=not_held_out, links
WITH lists AS (
    SELECT * FROM links
    WHERE raw > 1e-9
    QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY round(raw, 9) DESC, neighbour_id) <= 20
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, recipe_id) AS place
    FROM (
        SELECT user_id, neighbour_id AS recipe_id, sum(raw * rating) AS score
        FROM matrix JOIN lists USING (recipe_id) GROUP BY 1, 2
    ) ANTI JOIN matrix USING (user_id, recipe_id)
)
SELECT top_n, count(user_id) AS n_users, count(*) FILTER (place <= top_n) AS n_hits,
    n_hits / nullif(n_users, 0) AS hit_rate
FROM (VALUES (1), (5), (10)) tried(top_n)
LEFT JOIN (SELECT user_id, place FROM held_out LEFT JOIN ranked USING (user_id, recipe_id)) ON true
GROUP BY 1

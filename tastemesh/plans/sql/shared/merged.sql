-- uses: counted
WITH newest AS (
    SELECT * FROM rating_changes
    WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL
        AND (change_kind = 'delete' OR change_kind = 'set' AND isfinite(rating) AND rating >= 0)
    QUALIFY row_number() OVER (PARTITION BY user_id, recipe_id ORDER BY change_id DESC) = 1
)
SELECT user_id, recipe_id, coalesce(n.rating, c.rating) AS rating,
    CASE WHEN change_id IS NULL THEN 'kept' WHEN c.rating IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM counted c FULL JOIN newest n USING (user_id, recipe_id)
WHERE change_kind IS DISTINCT FROM 'delete'

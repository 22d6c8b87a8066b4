-- The ratings of the step named matrix, with their centred values and their recipe's norms.
SELECT *, sqrt(sum(rating * rating) OVER recipe) AS norm, sqrt(sum(centred * centred) OVER recipe) AS centred_norm
FROM (
    SELECT user_id, recipe_id, rating,
        CASE WHEN min(rating) OVER own = max(rating) OVER own THEN 0 ELSE rating - avg(rating) OVER own END AS centred
    FROM matrix
    WINDOW own AS (PARTITION BY recipe_id)
)
WINDOW recipe AS (PARTITION BY recipe_id)

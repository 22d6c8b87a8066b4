-- Each row of the step named profiles, predicted from the same user's others by the cosine of their vectors.
SELECT *, CASE WHEN abs(prediction - truth) < 1e-6 THEN 0 ELSE abs(prediction - truth) END AS abs_error
FROM (
    SELECT profile, user_id, recipe_id, sum(cosine * rating) / sum(cosine) AS prediction, truth
    FROM (
        SELECT profile, user_id, a.recipe_id, a.rating AS truth, b.rating,
            list_dot_product(a.v, b.v)
                / nullif(sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)), 0) AS cosine
        FROM profiles a JOIN profiles b USING (profile, user_id)
        WHERE a.recipe_id <> b.recipe_id
    )
    WHERE cosine > 1e-9
    GROUP BY ALL
)

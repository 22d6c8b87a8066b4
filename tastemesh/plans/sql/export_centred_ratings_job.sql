-- uses: raw_accepted
SELECT line_id, user_id, recipe_id, if(abs(centred) < 1e-9, 0, centred) AS centred_rating
FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY recipe_id) AS centred FROM raw_accepted)

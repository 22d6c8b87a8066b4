-- uses: target_evidence
SELECT *,
    row_number() OVER (PARTITION BY user_id, recipe_id ORDER BY round(cosine, 9) + 0 DESC, neighbour_id)::INT AS place
FROM target_evidence
QUALIFY place <= 2

-- uses: counted
SELECT user_id, recipe_id, rated_at::DATE AS rated_on, rating,
    dense_rank() OVER (ORDER BY user_id) - 1 AS user_index, dense_rank() OVER (ORDER BY recipe_id) - 1 AS item_id
FROM counted

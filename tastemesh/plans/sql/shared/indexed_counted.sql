-- uses: indexed_accepted
SELECT user_id, item_id AS recipe_id, arg_max(rating, line_id) AS rating FROM indexed_accepted GROUP BY 1, 2

-- uses: indexed_accepted
SELECT line_id, user_id, item_id, rating - 1 AS rating FROM indexed_accepted

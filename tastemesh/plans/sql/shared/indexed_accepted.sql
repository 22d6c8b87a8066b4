-- uses: indexed_ratings
SELECT * FROM indexed_ratings WHERE item_id IS NOT NULL

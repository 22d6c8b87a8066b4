-- uses: indexed_accepted
WITH training AS (SELECT * FROM indexed_accepted WHERE split_name = 'train')
SELECT l.split_name, count(*) AS n_lines, count(a.line_id) AS n_accepted,
    count(DISTINCT a.user_id) AS n_users, count(DISTINCT a.item_id) AS n_items,
    count(DISTINCT a.item_id) FILTER (i.item_id IS NULL) AS n_unseen_items,
    count(DISTINCT (a.user_id, a.item_id)) FILTER (l.split_name <> 'train' AND c.item_id IS NOT NULL) AS n_leaked
FROM indexed_lines l
LEFT JOIN indexed_accepted a ON a.line_id = l.line_id
LEFT JOIN (SELECT DISTINCT item_id FROM training) i ON i.item_id = a.item_id
LEFT JOIN (SELECT DISTINCT user_id, item_id FROM training) c ON c.user_id = a.user_id AND c.item_id = a.item_id
GROUP BY 1

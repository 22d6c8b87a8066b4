-- uses: matrix=indexed_counted, target_evidence, signed_links
SELECT user_id, recipe_id AS item_id, sum(e.raw * rating) / sum(e.raw) AS prediction
FROM target_evidence e JOIN signed_links USING (recipe_id, neighbour_id)
WHERE e.raw > 1e-9
    AND (raw_a[1:5] = raw_b[1:5] OR raw_a[6:10] = raw_b[6:10] OR raw_a[11:15] = raw_b[11:15]
        OR raw_a[16:20] = raw_b[16:20])
GROUP BY 1, 2

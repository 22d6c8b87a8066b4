-- uses: csv_lines=interaction_lines, csv_records
SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS recipe_id,
    try_cast(f[4] AS DOUBLE) AS rating, nullif(f[5], '') AS review
FROM csv_records
WHERE len(f) = 5 AND regexp_full_match(f[4], '[0-9]+([.][0-9]+)?')
    AND regexp_full_match(f[1], '[0-9]+') AND user_id IS NOT NULL
    AND regexp_full_match(f[2], '[0-9]+') AND recipe_id IS NOT NULL

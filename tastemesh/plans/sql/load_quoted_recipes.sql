-- uses: csv_lines=recipe_lines, csv_records
SELECT try_cast(f[2] AS BIGINT) AS recipe_id, nullif(f[1], '') AS recipe_name,
    CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS INT) END AS cook_minutes,
    CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[5] >= '0001'
        THEN try_cast(f[5] AS DATE) END AS submitted,
    CASE WHEN regexp_full_match(f[7], '\[(-?[0-9]+([.][0-9]+)?, ){6}-?[0-9]+([.][0-9]+)?\]')
        THEN try_cast(f[7] AS DOUBLE[]) END AS nutrition,
    nullif(f[10], '') AS description
FROM csv_records
WHERE len(f) = 12 AND regexp_full_match(f[2], '[0-9]+') AND recipe_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY line_id DESC) = 1

-- The unquoted fields of each finished record in the step named csv_lines.
WITH counted_quotes AS (
    SELECT *, len(string_split(line_text, '"')) - 1 AS quotes FROM csv_lines
), starts AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_id) - quotes) % 2 = 0 AS is_first
    FROM counted_quotes
), assigned AS (
    SELECT *, max(CASE WHEN is_first THEN line_id END) OVER (PARTITION BY file_name ORDER BY line_id) AS first_id
    FROM starts
), records AS (
    SELECT first_id, string_agg(line_text, chr(10) ORDER BY line_id) AS record
    FROM assigned
    GROUP BY 1
    HAVING sum(quotes) % 2 = 0
)
SELECT first_id AS line_id,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS f
FROM records

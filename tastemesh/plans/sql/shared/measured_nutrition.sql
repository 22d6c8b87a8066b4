SELECT line_id, try_cast(id AS BIGINT) AS recipe_id,
    [try_cast(amount AS DOUBLE) FOR amount IN string_split(amounts, ',')[1:7]] AS nutrition
FROM (
    SELECT line_id, string_split(line_text, ',')[2] AS id,
        replace(string_split(string_split(line_text, '[')[3], ']')[1], '"', '') AS amounts
    FROM recipe_lines
    WHERE NOT starts_with(line_text, 'name')
)
WHERE regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL
    AND regexp_full_match(amounts || ',', '( *-?[0-9]+([.][0-9]+)? *,){7,}')

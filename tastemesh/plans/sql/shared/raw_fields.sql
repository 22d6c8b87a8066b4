SELECT line_id, file_name, line_text, f[3] AS date_text,
    CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS recipe_id,
    CASE WHEN regexp_full_match(f[4], '[0-9]+([.][0-9]+)?') THEN try_cast(f[4] AS DOUBLE) END AS rating
FROM (SELECT *, string_split(line_text, ',') AS f FROM interaction_lines)

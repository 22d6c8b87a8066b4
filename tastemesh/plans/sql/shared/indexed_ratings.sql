-- Indexed lines with a valid user, recipe and rating; the item may still be null.
SELECT * FROM (
    SELECT line_id, split_name, f[3] AS date_text,
        CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS recipe_id,
        CASE WHEN regexp_full_match(f[4], '[0-9]+([.][0-9]+)?') THEN try_cast(f[4] AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS item_id
    FROM (SELECT *, string_split(line_text, ',') AS f FROM indexed_lines)
)
WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND rating IS NOT NULL

-- uses: raw_fields
SELECT line_id, file_name,
    CASE
        WHEN starts_with(line_text, 'user_id') THEN 'header'
        WHEN len(string_split(rtrim(line_text, ','), ',')) < 4 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_user_id'
        WHEN recipe_id IS NULL THEN 'bad_recipe_id'
        WHEN rating IS NULL THEN 'bad_rating'
    END AS reason,
    line_text
FROM raw_fields
WHERE reason IS NOT NULL

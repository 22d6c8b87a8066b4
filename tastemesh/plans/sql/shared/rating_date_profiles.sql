-- uses: indexed_accepted
SELECT 'date' AS profile, user_id, item_id AS recipe_id, rating, [rating, d[1] * 1000 + d[2] * 32 + d[3]] AS v
FROM (SELECT *, try_cast(string_split(date_text, '-') AS DOUBLE[]) AS d FROM indexed_accepted)
WHERE regexp_full_match(date_text, '[0-9]{1,4}-[0-9]{1,4}-[0-9]{1,4}')
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_id DESC) = 1

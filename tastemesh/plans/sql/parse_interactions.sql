-- uses: raw_accepted
SELECT line_id, user_id, recipe_id,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE) END AS rated_on,
    rating
FROM raw_accepted

-- uses: matrix=counted, signed_links
WITH tried(n_bands, width) AS (
    VALUES (1, 20), (2, 10), (4, 5), (5, 4), (10, 2)
), outcomes AS (
    SELECT n_bands, round(raw, 9) >= 0.8 AS is_similar,
        list_bool_or([substr(raw_a, p, width) = substr(raw_b, p, width) FOR p IN range(1, 21, width)]) AS is_candidate
    FROM signed_links, tried
    WHERE recipe_id < neighbour_id
)
SELECT n_bands, count(*) FILTER (is_candidate) AS n_candidates, count(*) FILTER (is_similar) AS n_similar,
    count(*) FILTER (is_candidate AND is_similar) AS n_found, n_found / nullif(n_similar, 0) AS recall
FROM tried LEFT JOIN outcomes USING (n_bands)
GROUP BY 1

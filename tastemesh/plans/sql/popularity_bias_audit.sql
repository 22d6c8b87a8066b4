-- uses: matrix=counted, links
WITH variants AS (
    SELECT * FROM unnest(['uncentred', 'centred']) v(variant)
), lists AS (
    SELECT variant, recipe_id, neighbour_id, if(variant = 'centred', cosine, raw) AS weight
    FROM links, variants
    WHERE weight > 1e-9
    QUALIFY row_number() OVER (PARTITION BY variant, recipe_id ORDER BY round(weight, 9) DESC, neighbour_id) <= 20
), offers AS (
    SELECT * FROM (
        SELECT variant, user_id, neighbour_id AS recipe_id, sum(weight * rating) / sum(weight) AS prediction
        FROM matrix JOIN lists USING (recipe_id) GROUP BY 1, 2, 3
    ) ANTI JOIN matrix USING (user_id, recipe_id)
    QUALIFY row_number() OVER (PARTITION BY variant, user_id ORDER BY round(prediction, 9) DESC, recipe_id) <= 5
), tiers AS (
    SELECT recipe_id, max(1::BIGINT << bit) AS tier
    FROM (SELECT recipe_id, count(*) AS n FROM matrix GROUP BY 1), range(40) b(bit)
    WHERE 1::BIGINT << bit <= n
    GROUP BY 1
)
SELECT variant, tier, count(DISTINCT recipe_id) AS n_recipes,
    count(DISTINCT recipe_id) FILTER (user_id IS NOT NULL) AS n_offered, count(user_id) AS n_offers,
    count(user_id) / nullif(sum(count(user_id)) OVER (PARTITION BY variant), 0) AS offer_share
FROM (SELECT * FROM tiers, variants) LEFT JOIN offers USING (variant, recipe_id)
GROUP BY 1, 2

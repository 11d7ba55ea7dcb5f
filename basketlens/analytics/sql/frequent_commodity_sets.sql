WITH RECURSIVE held AS (
    SELECT DISTINCT basket_id, commodity_desc
    FROM transaction_data JOIN products USING (product_id)
    WHERE basket_id IS NOT NULL AND commodity_desc IS NOT NULL
),
-- Each basket with every frequent set that it holds, grown one commodity at a time.
holding AS (
    SELECT basket_id, []::VARCHAR[] AS members, count(*) OVER () AS all_baskets FROM baskets
    UNION ALL
    SELECT basket_id, list_append(members, commodity_desc), all_baskets
    FROM holding JOIN held USING (basket_id)
    WHERE len(members) = 0 OR commodity_desc > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, commodity_desc) >= greatest(20, all_baskets / 200)
)
SELECT array_to_string(members, '|') AS commodities,
    len(members)::INT AS set_size,
    count(*) AS baskets,
    count(*) / all_baskets AS support
FROM holding
WHERE len(members) > 0
GROUP BY members, all_baskets

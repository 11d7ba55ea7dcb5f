WITH loaded AS (
    SELECT NULL::BIGINT AS batch_id, * EXCLUDE (line_no, paid, retail_off, coupon_off, match_off)
    FROM lines
    WHERE day IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at, paid, coupon_off) FROM reloaded
),
with_campaign AS (
    SELECT *, (
        SELECT first(p.campaign ORDER BY p.start_day DESC, p.campaign DESC)
        FROM periods p
        JOIN campaign_table t ON t.campaign = p.campaign
        JOIN coupon c ON c.campaign = p.campaign
        WHERE t.household_key = l.household_key
            AND c.product_id = l.product_id
            AND l.day BETWEEN p.opens AND p.closes
    ) AS campaign
    FROM loaded l
    WHERE is_coupon
    UNION ALL BY NAME
    SELECT * FROM loaded WHERE NOT is_coupon
),
facts AS (
    SELECT * EXCLUDE (is_coupon),
        basket_id IS NOT NULL AND bool_or(is_coupon) OVER basket AS basket_with_disc,
        basket_id IS NOT NULL AND count(campaign) OVER basket > 0 AS basket_with_camp
    FROM with_campaign
    WINDOW basket AS (PARTITION BY batch_id, basket_id)
)
SELECT f.* EXCLUDE (batch_id)
FROM facts f LEFT JOIN owners o ON o.day = f.day
WHERE f.batch_id IS NOT DISTINCT FROM o.batch_id

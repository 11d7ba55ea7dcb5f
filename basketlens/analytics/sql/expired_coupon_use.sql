WITH purchases AS (
    SELECT household_key, product_id, day, count(*) AS coupon_lines
    FROM attributed
    WHERE is_coupon AND campaign IS NULL
        AND household_key IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT p.household_key, p.product_id, p.day,
        first(a.campaign ORDER BY a.day DESC, a.campaign DESC) AS campaign,
        p.day - max(a.day) AS days_late
    FROM purchases p
    JOIN contacts t ON t.household_key = p.household_key
    JOIN coupon c ON c.product_id = p.product_id AND c.campaign = t.campaign
    JOIN active a ON a.campaign = t.campaign AND a.day < p.day
    GROUP BY p.household_key, p.product_id, p.day
)
FROM purchases LEFT JOIN latest USING (household_key, product_id, day)

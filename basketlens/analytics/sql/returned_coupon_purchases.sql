WITH purchases AS (
    SELECT household_key, sum(coupon_off) AS granted, EXISTS (
        FROM transaction_data r
        WHERE r.household_key = p.household_key AND r.product_id = p.product_id
            AND r.quantity < 0 AND r.day BETWEEN p.day AND p.day + 28
            AND NOT EXISTS (
                FROM transaction_data later
                WHERE later.household_key = p.household_key AND later.product_id = p.product_id
                    AND later.quantity > 0 AND later.day > p.day AND later.day <= r.day
            )
    ) AS came_back
    FROM lines p
    WHERE is_coupon AND quantity > 0
        AND household_key IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
    GROUP BY household_key, product_id, day
)
SELECT household_key,
    count(*) AS coupon_purchases,
    count(*) FILTER (came_back) AS returned_purchases,
    sum(if(came_back, granted, 0))::DOUBLE AS returned_coupon_disc,
    returned_purchases / coupon_purchases AS return_rate
FROM purchases
GROUP BY household_key

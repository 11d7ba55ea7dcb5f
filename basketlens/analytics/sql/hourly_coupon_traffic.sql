WITH earliest AS (
    SELECT DISTINCT ON (basket_id) basket_id, day, trans_time
    FROM lines
    WHERE day IS NOT NULL AND trans_time BETWEEN 0 AND 2359 AND trans_time % 100 < 60
    ORDER BY day, trans_time
)
SELECT (day - 7 * floor((day - 1) / 7))::INT AS week_day,
    trans_time // 100 AS hour_of_day,
    count(*) AS baskets,
    count(*) FILTER (basket_with_disc) AS coupon_baskets,
    coupon_baskets / count(*) AS coupon_rate,
    sum(basket_paid)::DOUBLE AS sales
FROM baskets LEFT JOIN earliest USING (basket_id)
GROUP BY week_day, hour_of_day

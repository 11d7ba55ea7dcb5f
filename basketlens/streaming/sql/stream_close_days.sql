SELECT day, store_id,
    count(*) FILTER (on_time) AS line_count,
    count(*) FILTER (on_time AND is_coupon) AS coupon_lines,
    count(DISTINCT basket_id) FILTER (on_time) AS baskets,
    sum(if(on_time, paid, 0))::DOUBLE AS sales,
    count(*) FILTER (NOT on_time) AS late_lines,
    sum(if(on_time, 0, paid))::DOUBLE AS late_sales
FROM (
    SELECT *,
        coalesce(received_at < DATE '2021-01-04' + day + INTERVAL 7 HOUR, false) AS on_time
    FROM feed_lines
)
GROUP BY day, store_id

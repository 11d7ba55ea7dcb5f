WITH weeks AS (
    SELECT store_id, week_no, sum(paid) AS paid, sum(if(is_coupon, paid, 0)) AS coupon_paid
    FROM lines
    WHERE store_id IS NOT NULL AND week_no IS NOT NULL
    GROUP BY ALL
)
SELECT w.store_id, w.week_no,
    w.paid::DOUBLE AS sales,
    w.coupon_paid::DOUBLE AS coupon_sales,
    sum(e.paid) FILTER (e.week_no >= w.week_no - 3)::DOUBLE AS sales_4w,
    sum(e.coupon_paid) FILTER (e.week_no >= w.week_no - 3) / nullif(sales_4w, 0) AS coupon_share_4w,
    sum(e.paid)::DOUBLE AS sales_to_date,
    sum(e.paid) FILTER (e.week_no = w.week_no - 52)::DOUBLE AS sales_year_before
FROM weeks w JOIN weeks e ON e.store_id = w.store_id AND e.week_no <= w.week_no
GROUP BY w.store_id, w.week_no, w.paid, w.coupon_paid

SELECT day, store_id,
    count(*) AS line_count,
    count(*) FILTER (copy_no > 1) AS extra_lines,
    sum(paid) FILTER (copy_no > 1)::DOUBLE AS extra_sales,
    extra_lines / line_count AS extra_share
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY household_key, basket_id, day, product_id, quantity, sales_value, store_id,
            retail_disc, trans_time, week_no, coupon_disc, coupon_match_disc
    ) AS copy_no
    FROM lines
)
GROUP BY day, store_id
HAVING extra_lines > 0

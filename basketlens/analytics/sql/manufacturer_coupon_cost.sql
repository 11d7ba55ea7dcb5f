SELECT manufacturer, brand,
    count(*) AS line_count,
    count(*) FILTER (is_coupon) AS coupon_lines,
    count(DISTINCT household_key) FILTER (is_coupon) AS coupon_households,
    sum(paid)::DOUBLE AS sales,
    sum(retail_off)::DOUBLE AS retail_disc,
    sum(coupon_off)::DOUBLE AS coupon_disc,
    sum(match_off)::DOUBLE AS coupon_match_disc,
    sum(coupon_off) / nullif((SELECT sum(coupon_off) FROM lines), 0) AS coupon_share
FROM lines LEFT JOIN products USING (product_id)
GROUP BY manufacturer, brand
HAVING coupon_lines > 0

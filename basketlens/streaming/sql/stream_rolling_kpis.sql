SELECT store_id, end_day,
    count(*) AS line_count,
    count(*) FILTER (is_coupon) AS coupon_lines,
    sum(paid)::DOUBLE AS sales,
    sum(coupon_off)::DOUBLE AS coupon_disc
FROM (SELECT *, unnest(generate_series(day, day + 6))::INT AS end_day FROM lines)
GROUP BY store_id, end_day

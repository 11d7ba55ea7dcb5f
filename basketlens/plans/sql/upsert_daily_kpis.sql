SELECT day, store_id,
    count(*) AS line_count,
    count(*) FILTER (is_coupon) AS coupon_lines,
    sum(paid)::DOUBLE AS sales,
    sum(coupon_off)::DOUBLE AS coupon_disc,
    batch_id
FROM (
    FROM lines ANTI JOIN owners USING (day)
    UNION ALL BY NAME
    FROM reloaded SEMI JOIN owners USING (batch_id, day)
)
WHERE day IS NOT NULL
GROUP BY day, store_id, batch_id

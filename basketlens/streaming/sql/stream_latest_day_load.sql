SELECT day, batch_id,
    count(*) AS line_count,
    count(*) FILTER (is_coupon) AS coupon_lines,
    sum(paid)::DOUBLE AS sales,
    (sum(count(*)) OVER (PARTITION BY day) - count(*))::BIGINT AS superseded_lines
FROM reloaded
GROUP BY day, batch_id, received_at
QUALIFY row_number() OVER (PARTITION BY day ORDER BY received_at DESC, batch_id DESC) = 1

SELECT
    CASE
        WHEN campaign IS NOT NULL THEN 'attributed'
        WHEN day < (SELECT min(day) FROM active) THEN 'before_first_campaign'
        ELSE 'unmatched'
    END AS status,
    count(*) AS line_count,
    sum(coupon_off)::DOUBLE AS coupon_disc,
    min(day) AS first_day,
    max(day) AS last_day
FROM attributed
WHERE is_coupon
GROUP BY status

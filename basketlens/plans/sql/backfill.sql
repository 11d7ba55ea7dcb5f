SELECT day,
    (floor((day - 1) / 91) * 91 + 1)::INT AS range_start,
    count(*) AS line_count,
    count(*) FILTER (is_coupon) AS coupon_lines,
    count(campaign) AS matched_lines,
    sum(paid)::DOUBLE AS sales
FROM attributed
WHERE day IS NOT NULL
GROUP BY day

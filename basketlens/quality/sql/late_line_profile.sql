WITH timed AS (
    SELECT *, greatest(received_at::DATE - DATE '2021-01-04' + 1 - day, 0) AS days_late
    FROM feed_lines
    WHERE day IS NOT NULL
),
latest AS (SELECT max(days_late) AS days_late FROM timed GROUP BY day)
SELECT days_late,
    count(*) AS line_count,
    count(*) FILTER (is_coupon) AS coupon_lines,
    sum(paid)::DOUBLE AS sales,
    (SELECT avg((days_late <= t.days_late)::INT) FROM timed) AS covered_share,
    (SELECT avg((days_late <= t.days_late)::INT) FROM latest) AS complete_day_share
FROM timed t
GROUP BY days_late

WITH marked AS (
    SELECT *, day - lag(day) OVER (PARTITION BY household_key ORDER BY day) > 28 AS opens
    FROM lines
    WHERE household_key IS NOT NULL AND day IS NOT NULL
)
SELECT household_key,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS line_count,
    count(*) FILTER (is_coupon) AS coupon_lines,
    sum(paid)::DOUBLE AS sales
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY household_key ORDER BY day) AS spell
    FROM marked
)
GROUP BY household_key, spell

WITH trips AS (
    SELECT bool_or(is_coupon) AS with_coupon,
        lead(day) OVER in_order - day AS gap,
        lead(bool_or(is_coupon)) OVER in_order AS next_with_coupon
    FROM lines
    WHERE household_key IS NOT NULL AND day IS NOT NULL
    GROUP BY household_key, day
    WINDOW in_order AS (PARTITION BY household_key ORDER BY day)
)
SELECT with_coupon,
    count(*) AS visits,
    count(gap) AS followed_visits,
    avg(gap) AS mean_gap,
    median(gap) AS median_gap,
    avg(next_with_coupon::INT) AS next_coupon_rate
FROM trips
GROUP BY with_coupon

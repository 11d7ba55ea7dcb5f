WITH dated AS (
    SELECT household_key, is_coupon,
        floor((day - 1) / 28)::INT AS period,
        min(period) OVER (PARTITION BY household_key) AS cohort
    FROM lines
    WHERE household_key IS NOT NULL AND day IS NOT NULL
),
members AS (
    SELECT household_key, cohort, bool_or(is_coupon AND period = cohort) AS coupon_start
    FROM dated
    GROUP BY household_key, cohort
),
sizes AS (SELECT cohort, coupon_start, count(*) AS cohort_households FROM members GROUP BY ALL)
SELECT cohort, coupon_start,
    period - cohort AS periods_since,
    count(DISTINCT household_key) AS active_households,
    cohort_households,
    active_households / cohort_households AS retention
FROM dated JOIN members USING (household_key, cohort) JOIN sizes USING (cohort, coupon_start)
GROUP BY cohort, coupon_start, period, cohort_households

WITH bought AS (
    SELECT *, min(day) OVER (PARTITION BY household_key, product_id) AS trial_day
    FROM lines
    WHERE household_key IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL AND quantity > 0
),
trials AS (
    SELECT product_id,
        bool_or(is_coupon AND day = trial_day) AS coupon_trial,
        bool_or(NOT is_coupon AND day > trial_day) AS repeats
    FROM bought
    GROUP BY household_key, product_id
)
SELECT product_id, coupon_trial,
    count(*) AS triers,
    count(*) FILTER (repeats) AS repeaters,
    repeaters / triers AS repeat_rate
FROM trials
GROUP BY product_id, coupon_trial

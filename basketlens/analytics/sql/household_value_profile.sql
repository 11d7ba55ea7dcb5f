SELECT household_key,
    (SELECT max(day) FROM lines) - max(day) AS recency_days,
    count(DISTINCT basket_id) AS baskets,
    count(DISTINCT basket_id) FILTER (is_coupon) AS coupon_baskets,
    sum(paid)::DOUBLE AS sales,
    (SELECT count(*) FROM contacts c WHERE c.household_key = l.household_key) AS campaigns,
    (1 + 10 * (rank() OVER (ORDER BY sum(paid) DESC) - 1) // count(*) OVER ())::INT AS sales_decile
FROM lines l
WHERE household_key IS NOT NULL
GROUP BY household_key

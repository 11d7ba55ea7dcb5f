SELECT household_key, day, campaign,
    count(*) AS line_count,
    count(DISTINCT product_id) AS products,
    sum(coupon_off)::DOUBLE AS coupon_disc
FROM attributed
WHERE campaign IS NOT NULL
GROUP BY household_key, day, campaign

SELECT count(*) AS baskets,
    count(*) FILTER (basket_with_disc) AS coupon_baskets,
    coupon_baskets / nullif(count(*), 0) AS coupon_rate
FROM baskets

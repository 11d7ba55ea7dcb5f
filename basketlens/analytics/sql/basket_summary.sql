SELECT basket_id,
    min(household_key) AS household_key,
    min(day) AS day,
    count(*) AS line_count,
    count(DISTINCT product_id) AS products,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    sum(paid)::DOUBLE AS sales,
    sum(retail_off)::DOUBLE AS retail_disc,
    sum(coupon_off)::DOUBLE AS coupon_disc,
    sum(match_off)::DOUBLE AS coupon_match_disc,
    bool_or(is_coupon) AS basket_with_disc,
    count(campaign) > 0 AS basket_with_camp
FROM attributed
WHERE basket_id IS NOT NULL
GROUP BY basket_id

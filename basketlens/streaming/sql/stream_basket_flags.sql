SELECT basket_id,
    count(*) AS line_count,
    sum(paid)::DOUBLE AS sales,
    bool_or(is_coupon) AS basket_with_disc,
    count(campaign) > 0 AS basket_with_camp
FROM attributed
WHERE basket_id IS NOT NULL
GROUP BY basket_id

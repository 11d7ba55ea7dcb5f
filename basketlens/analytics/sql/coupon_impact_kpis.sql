SELECT ['week_store', 'week', 'store', 'total'][grouping(week_no, store_id) + 1] AS grain,
    week_no, store_id, basket_with_disc,
    count(*) AS line_count,
    count(DISTINCT basket_id) AS baskets,
    count(DISTINCT household_key) AS households,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    sum(paid)::DOUBLE AS sales,
    sum(retail_off)::DOUBLE AS retail_disc,
    sum(coupon_off)::DOUBLE AS coupon_disc,
    sum(match_off)::DOUBLE AS coupon_match_disc
FROM flagged_lines
GROUP BY basket_with_disc, CUBE (week_no, store_id)

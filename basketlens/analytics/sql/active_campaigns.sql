SELECT a.campaign,
    c.campaign IS NOT NULL AS targeted,
    count(*) AS line_count,
    count(*) FILTER (is_coupon) AS coupon_lines,
    count(DISTINCT basket_id) AS baskets,
    count(DISTINCT l.household_key) AS households,
    sum(paid)::DOUBLE AS sales
FROM lines l
JOIN active a USING (day)
LEFT JOIN contacts c ON c.campaign = a.campaign AND c.household_key = l.household_key
GROUP BY ALL

SELECT campaign, department,
    count(DISTINCT product_id) AS offered_products,
    count(DISTINCT product_id) FILTER (line_no IS NOT NULL) AS redeemed_products,
    redeemed_products / offered_products AS uptake,
    coalesce(sum(paid), 0)::DOUBLE AS sales
FROM (SELECT DISTINCT campaign, product_id FROM coupon)
LEFT JOIN products USING (product_id)
LEFT JOIN matched USING (campaign, product_id)
WHERE campaign IS NOT NULL AND product_id IS NOT NULL
GROUP BY campaign, department

SELECT coupon_upc, campaign,
    count(DISTINCT product_id) AS products,
    count(DISTINCT product_id) FILTER (line_no IS NOT NULL) AS redeemed_products,
    count(line_no) AS matched_lines,
    coalesce(sum(paid), 0)::DOUBLE AS sales,
    (SELECT count(*) FROM coupon_redempt WHERE coupon_upc = c.coupon_upc AND campaign = c.campaign)
        AS log_rows
FROM (SELECT DISTINCT * FROM coupon WHERE COLUMNS(*) IS NOT NULL) c
LEFT JOIN matched USING (campaign, product_id)
GROUP BY coupon_upc, campaign

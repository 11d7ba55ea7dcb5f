SELECT e.household_key, e.day, e.coupon_upc, e.campaign,
    count(DISTINCT l.line_no) AS backing_lines,
    max(l.day) AS purchase_day
FROM (SELECT DISTINCT * FROM coupon_redempt WHERE COLUMNS(*) IS NOT NULL) e
LEFT JOIN coupon c ON c.coupon_upc = e.coupon_upc AND c.campaign = e.campaign
LEFT JOIN lines l ON l.is_coupon
    AND l.household_key = e.household_key
    AND l.product_id = c.product_id
    AND l.day BETWEEN e.day - 7 AND e.day
GROUP BY ALL

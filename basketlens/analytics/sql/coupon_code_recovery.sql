SELECT household_key, day, product_id,
    count(DISTINCT line_no) AS coupon_lines,
    count(DISTINCT f.coupon_upc) AS codes,
    CASE WHEN codes = 1 THEN min(f.coupon_upc) END AS coupon_upc,
    EXISTS (FROM coupon_redempt r WHERE r.household_key = l.household_key) AS household_logged
FROM lines l
LEFT JOIN (FROM coupon_redempt JOIN coupon USING (coupon_upc, campaign)) f
    USING (household_key, day, product_id)
WHERE is_coupon AND household_key IS NOT NULL AND day IS NOT NULL AND product_id IS NOT NULL
GROUP BY household_key, day, product_id

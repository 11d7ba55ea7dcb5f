WITH coupon_lines AS (FROM attributed WHERE is_coupon AND day IS NOT NULL),
listed AS (SELECT campaign FROM campaign_desc UNION SELECT NULL)
SELECT c.campaign,
    (SELECT count(*) FROM contacts WHERE campaign = c.campaign) AS targeted,
    count(line_no) AS line_count,
    count(DISTINCT household_key) AS households,
    count(DISTINCT (household_key, day)) FILTER (household_key IS NOT NULL) AS redemptions,
    coalesce(sum(paid), 0)::DOUBLE AS sales,
    (
        SELECT product_id FROM coupon_lines
        WHERE campaign IS NOT DISTINCT FROM c.campaign AND product_id IS NOT NULL
        GROUP BY product_id ORDER BY sum(paid) DESC, product_id LIMIT 1
    ) AS top_product
FROM listed c LEFT JOIN coupon_lines l ON l.campaign IS NOT DISTINCT FROM c.campaign
GROUP BY c.campaign

WITH household_days AS (
    SELECT household_key, list(campaign ORDER BY campaign) AS running
    FROM contacts JOIN active USING (campaign)
    GROUP BY household_key, day
),
entitled AS (
    SELECT running, count(DISTINCT product_id) AS eligible
    FROM (SELECT running, unnest(running) AS campaign FROM household_days GROUP BY running)
    JOIN coupon USING (campaign)
    GROUP BY running
)
SELECT household_key,
    count(*) FILTER (eligible > 0) AS offer_days,
    coalesce(sum(eligible), 0)::BIGINT AS product_days,
    coalesce(max(eligible), 0) AS peak_products
FROM (SELECT DISTINCT household_key FROM campaign_table WHERE household_key IS NOT NULL)
LEFT JOIN household_days USING (household_key)
LEFT JOIN entitled USING (running)
GROUP BY household_key

SELECT *,
    CASE
        WHEN household_key IS NULL OR day IS NULL OR coupon_upc IS NULL OR campaign IS NULL
            THEN 'incomplete'
        WHEN NOT EXISTS (FROM campaign_desc WHERE campaign = r.campaign)
            THEN 'unknown_campaign'
        WHEN NOT EXISTS (
            FROM contacts WHERE campaign = r.campaign AND household_key = r.household_key
        ) THEN 'not_targeted'
        WHEN NOT EXISTS (FROM coupon WHERE campaign = r.campaign AND coupon_upc = r.coupon_upc)
            THEN 'unknown_coupon'
        WHEN NOT EXISTS (FROM active WHERE campaign = r.campaign AND day = r.day)
            THEN 'outside_period'
        ELSE 'valid'
    END AS status
FROM (SELECT *, count(*) AS copies FROM coupon_redempt GROUP BY ALL) r

WITH orphans (table_name, column_name, missing_value) AS (
    SELECT 'transaction_data', 'product_id', product_id
    FROM transaction_data ANTI JOIN product USING (product_id)
    UNION ALL
    SELECT 'coupon', 'product_id', product_id FROM coupon ANTI JOIN product USING (product_id)
    UNION ALL
    SELECT 'campaign_table', 'campaign', campaign
    FROM campaign_table ANTI JOIN campaign_desc USING (campaign)
    UNION ALL
    SELECT 'coupon', 'campaign', campaign FROM coupon ANTI JOIN campaign_desc USING (campaign)
    UNION ALL
    SELECT 'coupon_redempt', 'campaign', campaign
    FROM coupon_redempt ANTI JOIN campaign_desc USING (campaign)
    UNION ALL
    SELECT 'coupon_redempt', 'coupon_upc', coupon_upc
    FROM coupon_redempt ANTI JOIN coupon USING (coupon_upc)
    UNION ALL
    SELECT 'campaign_table', 'household_key', household_key
    FROM campaign_table ANTI JOIN transaction_data USING (household_key)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL

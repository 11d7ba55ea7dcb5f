WITH fields (table_name, column_name, cells) AS (
    SELECT 'transaction_data', 'household_key', list(household_key) FROM transaction_data
    UNION ALL SELECT 'transaction_data', 'basket_id', list(basket_id) FROM transaction_data
    UNION ALL SELECT 'transaction_data', 'day', list(day::VARCHAR) FROM transaction_data
    UNION ALL SELECT 'transaction_data', 'product_id', list(product_id) FROM transaction_data
    UNION ALL SELECT 'campaign_desc', 'campaign', list(campaign) FROM campaign_desc
    UNION ALL SELECT 'campaign_table', 'household_key', list(household_key) FROM campaign_table
    UNION ALL SELECT 'campaign_table', 'campaign', list(campaign) FROM campaign_table
    UNION ALL SELECT 'coupon', 'coupon_upc', list(coupon_upc) FROM coupon
    UNION ALL SELECT 'coupon', 'product_id', list(product_id) FROM coupon
    UNION ALL SELECT 'coupon', 'campaign', list(campaign) FROM coupon
    UNION ALL SELECT 'coupon_redempt', 'household_key', list(household_key) FROM coupon_redempt
    UNION ALL SELECT 'coupon_redempt', 'day', list(day::VARCHAR) FROM coupon_redempt
    UNION ALL SELECT 'coupon_redempt', 'coupon_upc', list(coupon_upc) FROM coupon_redempt
    UNION ALL SELECT 'coupon_redempt', 'campaign', list(campaign) FROM coupon_redempt
    UNION ALL SELECT 'hh_demographic', 'household_key', list(household_key) FROM hh_demographic
    UNION ALL SELECT 'product', 'product_id', list(product_id) FROM product
),
copies AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM fields)
    GROUP BY ALL
)
SELECT table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
    count(cell) AS distinct_keys,
    count(cell) FILTER (n > 1) AS duplicated_keys,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS max_copies
FROM fields LEFT JOIN copies USING (table_name, column_name)
GROUP BY table_name, column_name

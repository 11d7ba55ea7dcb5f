SELECT count(*) AS line_count,
    count(DISTINCT household_key) AS households,
    count(DISTINCT basket_id) AS baskets,
    count(DISTINCT store_id) AS stores,
    count(DISTINCT product_id) AS products_sold,
    count(DISTINCT week_no) AS weeks,
    min(day) AS first_day,
    max(day) AS last_day,
    (SELECT count(DISTINCT department) FROM product) AS departments,
    (SELECT count(DISTINCT campaign) FROM campaign_desc) AS campaigns
FROM transaction_data

WITH counts (table_name, key_column, rows_in, keyed, rows_out) AS (
    SELECT 'transaction_data', 'day', count(*), count(day), count(day) FROM transaction_data
    UNION ALL
    SELECT 'campaign_desc', 'campaign', count(*), count(campaign), count(DISTINCT campaign)
    FROM campaign_desc
    UNION ALL
    SELECT 'campaign_table', 'campaign', count(*), count(campaign), count(campaign)
    FROM campaign_table
    UNION ALL
    SELECT 'hh_demographic', 'household_key', count(*), count(household_key),
        count(DISTINCT household_key)
    FROM hh_demographic
    UNION ALL
    SELECT 'product', 'product_id', count(*), count(product_id), count(DISTINCT product_id)
    FROM product
)
SELECT table_name, key_column, rows_in,
    rows_in - keyed AS null_rows,
    keyed - rows_out AS duplicate_rows,
    rows_out
FROM counts

WITH cells AS (
    FROM (
        SELECT 'transactions' AS table_name, COLUMNS(*)::VARCHAR
        FROM (
            SELECT * REPLACE (
                sales_value + 0.0::DOUBLE AS sales_value,
                retail_disc + 0.0::DOUBLE AS retail_disc,
                coupon_disc + 0.0::DOUBLE AS coupon_disc,
                coupon_match_disc + 0.0::DOUBLE AS coupon_match_disc
            )
            FROM transaction_data
        )
        UNION ALL BY NAME
        SELECT 'campaign_desc' AS table_name, COLUMNS(*)::VARCHAR FROM campaign_desc
        UNION ALL BY NAME SELECT 'campaign_table' AS table_name, * FROM campaign_table
        UNION ALL BY NAME SELECT 'coupon' AS table_name, * FROM coupon
        UNION ALL BY NAME SELECT 'hh_demographic' AS table_name, * FROM hh_demographic
        UNION ALL BY NAME SELECT 'product' AS table_name, * FROM product
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
declared AS (
    SELECT 'transactions' AS table_name, row_number() OVER () AS column_no, *
    FROM (DESCRIBE transaction_data)
    UNION ALL SELECT 'campaign_desc', row_number() OVER (), * FROM (DESCRIBE campaign_desc)
    UNION ALL SELECT 'campaign_table', row_number() OVER (), * FROM (DESCRIBE campaign_table)
    UNION ALL SELECT 'coupon', row_number() OVER (), * FROM (DESCRIBE coupon)
    UNION ALL SELECT 'hh_demographic', row_number() OVER (), * FROM (DESCRIBE hh_demographic)
    UNION ALL SELECT 'product', row_number() OVER (), * FROM (DESCRIBE product)
)
SELECT d.table_name, d.column_name, column_no::INT AS column_no,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END
        AS data_type,
    count(c.table_name) AS row_count,
    count(c.table_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_values
FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY ALL

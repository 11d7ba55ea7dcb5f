WITH texts AS (
    FROM (
        SELECT 'transaction_data' AS table_name,
            coalesce(list(COLUMNS('_key|_id|week_no')::VARCHAR), [])
        FROM transaction_data
        UNION ALL BY NAME
        SELECT 'campaign_desc' AS table_name, coalesce(list(COLUMNS('description|campaign')), [])
        FROM campaign_desc
        UNION ALL BY NAME
        SELECT 'campaign_table' AS table_name, coalesce(list(COLUMNS(*)), []) FROM campaign_table
        UNION ALL BY NAME
        SELECT 'coupon' AS table_name, coalesce(list(COLUMNS(*)), []) FROM coupon
        UNION ALL BY NAME
        SELECT 'hh_demographic' AS table_name, coalesce(list(COLUMNS(*)), []) FROM hh_demographic
        UNION ALL BY NAME
        SELECT 'product' AS table_name, coalesce(list(COLUMNS(*)), []) FROM product
    ) UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
rules (column_name, rule_name, allowed) AS (
    VALUES
        ('week_no', 'week_range', generate_series(1, 102)::VARCHAR[]),
        ('campaign', 'campaign_range', generate_series(1, 30)::VARCHAR[]),
        ('description', 'campaign_type', ['TypeA', 'TypeB', 'TypeC']),
        ('marital_status_code', 'marital_code', ['A', 'B', 'U']),
        ('brand', 'brand_label', ['Private', 'National'])
),
cells AS (SELECT table_name, column_name, unnest(list_append(cells, NULL)) AS cell FROM texts)
SELECT table_name, column_name, rule_name,
    count(cell) AS checked,
    count(cell) FILTER (NOT list_contains(allowed, cell)) AS violations
FROM cells JOIN rules USING (column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'max_length', count(cell), count(cell) FILTER (strlen(cell) > 45)
FROM cells
WHERE column_name <> 'week_no'
GROUP BY table_name, column_name

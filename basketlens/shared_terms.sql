-- Terms used by the SQL definitions in the packages' sql folders.
WITH
-- Purchase lines with a row number, the coupon test and exact amounts.
lines AS MATERIALIZED (
    SELECT *,
        row_number() OVER () AS line_no,
        coalesce(coupon_disc <> 0 AND NOT isnan(coupon_disc), false) AS is_coupon,
        coalesce(try_cast(sales_value AS DECIMAL(18, 2)), 0) AS paid,
        coalesce(try_cast(retail_disc AS DECIMAL(18, 2)), 0) AS retail_off,
        coalesce(try_cast(coupon_disc AS DECIMAL(18, 2)), 0) AS coupon_off,
        coalesce(try_cast(coupon_match_disc AS DECIMAL(18, 2)), 0) AS match_off
    FROM transaction_data
),
feed_lines AS MATERIALIZED (
    SELECT *,
        coalesce(coupon_disc <> 0 AND NOT isnan(coupon_disc), false) AS is_coupon,
        coalesce(try_cast(sales_value AS DECIMAL(18, 2)), 0) AS paid
    FROM transaction_feed
),
baskets AS (
    SELECT basket_id, bool_or(is_coupon) AS basket_with_disc, sum(paid) AS basket_paid
    FROM lines
    WHERE basket_id IS NOT NULL
    GROUP BY basket_id
),
flagged_lines AS (
    SELECT lines.*, coalesce(basket_with_disc, false) AS basket_with_disc
    FROM lines LEFT JOIN baskets USING (basket_id)
),
products AS (
    SELECT DISTINCT ON (product_id) * FROM product WHERE product_id IS NOT NULL ORDER BY ALL
),
demographics AS (
    SELECT DISTINCT ON (household_key) *
    FROM hh_demographic
    WHERE household_key IS NOT NULL
    ORDER BY ALL
),
periods AS (
    SELECT *, least(start_day, end_day) AS opens, greatest(start_day, end_day) AS closes
    FROM campaign_desc
    WHERE start_day IS NOT NULL AND end_day IS NOT NULL
),
active AS (
    SELECT DISTINCT campaign, unnest(generate_series(opens, closes))::INT AS day
    FROM periods
    WHERE campaign IS NOT NULL
),
contacts AS (
    SELECT DISTINCT campaign, household_key
    FROM campaign_table
    WHERE campaign IS NOT NULL AND household_key IS NOT NULL
),
-- One row per coupon line and combination of a period, a mailing and a coupon row that match it.
match_rows AS (
    SELECT l.line_no, p.campaign, p.start_day
    FROM lines l
    JOIN campaign_table t ON t.household_key = l.household_key
    JOIN coupon c ON c.product_id = l.product_id AND c.campaign = t.campaign
    JOIN periods p ON p.campaign = t.campaign AND l.day BETWEEN p.opens AND p.closes
    WHERE l.is_coupon
),
-- Each coupon line once per campaign that it matches.
matched AS (
    SELECT * FROM lines JOIN (SELECT DISTINCT line_no, campaign FROM match_rows) USING (line_no)
),
-- Every line once, with the campaign that wins it, if any.
attributed AS (
    SELECT *
    FROM lines
    LEFT JOIN (
        SELECT line_no, first(campaign ORDER BY start_day DESC, campaign DESC) AS campaign
        FROM match_rows
        GROUP BY line_no
    ) USING (line_no)
),
answers AS (
    SELECT *, EXISTS (
        FROM matched m WHERE m.campaign = c.campaign AND m.household_key = c.household_key
    ) AS is_answered
    FROM contacts c
),
-- Reloaded lines that fall within their batch's days, and the last batch to cover each day.
reloaded AS (
    SELECT l.*, b.received_at,
        coalesce(coupon_disc <> 0 AND NOT isnan(coupon_disc), false) AS is_coupon,
        coalesce(try_cast(sales_value AS DECIMAL(18, 2)), 0) AS paid,
        coalesce(try_cast(coupon_disc AS DECIMAL(18, 2)), 0) AS coupon_off
    FROM refresh_lines l JOIN refresh_batches b USING (batch_id)
    WHERE l.day BETWEEN b.start_day AND b.end_day
),
owners AS (
    SELECT day, first(batch_id ORDER BY received_at DESC, batch_id DESC) AS batch_id
    FROM (SELECT *, unnest(generate_series(start_day, end_day))::INT AS day FROM refresh_batches)
    GROUP BY day
),
-- The records of the unchecked purchase files, with their fields and the verdict on each.
file_records AS (
    SELECT file_id, record_no, record_text, [
        nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM (
        SELECT file_id, unnest(texts) AS record_text, generate_subscripts(texts, 1) AS record_no
        FROM (
            SELECT file_id, [t FOR t IN string_split_regex(file_text, '\r?\n') IF t <> ''] AS texts
            FROM stage_files
        )
    )
),
checked_records AS (
    SELECT r.*,
        [regexp_full_match(f, '-?[0-9]+') AND (f IS NULL OR try_cast(f AS INT) IS NOT NULL)
            FOR f IN r.fields] AS is_int,
        [regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') FOR f IN r.fields] AS is_double,
        CASE
            WHEN NOT is_int[3] THEN 'day'
            WHEN NOT is_int[5] THEN 'quantity'
            WHEN NOT is_double[6] THEN 'sales_value'
            WHEN NOT is_double[8] THEN 'retail_disc'
            WHEN NOT is_int[9] THEN 'trans_time'
            WHEN NOT is_int[10] THEN 'week_no'
            WHEN NOT is_double[11] THEN 'coupon_disc'
            WHEN NOT is_double[12] THEN 'coupon_match_disc'
        END AS unfit_column,
        CASE
            WHEN [lower(f) FOR f IN h.fields] IS DISTINCT FROM [
                'household_key', 'basket_id', 'day', 'product_id', 'quantity', 'sales_value',
                'store_id', 'retail_disc', 'trans_time', 'week_no', 'coupon_disc',
                'coupon_match_disc'
            ] THEN 'header'
            WHEN len(r.fields) <> 12 THEN 'field_count'
            WHEN unfit_column IS NOT NULL THEN 'bad_number'
        END AS reason
    FROM file_records r JOIN file_records h ON h.file_id = r.file_id AND h.record_no = 1
    WHERE r.record_no > 1
)

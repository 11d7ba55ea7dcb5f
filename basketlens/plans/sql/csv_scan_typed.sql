SELECT file_id,
    fields[1] AS household_key,
    fields[2] AS basket_id,
    try_cast(fields[3] AS INT) AS day,
    fields[4] AS product_id,
    try_cast(fields[5] AS INT) AS quantity,
    try_cast(fields[6] AS DOUBLE) AS sales_value,
    fields[7] AS store_id,
    try_cast(fields[8] AS DOUBLE) AS retail_disc,
    try_cast(fields[9] AS INT) AS trans_time,
    try_cast(fields[10] AS INT) AS week_no,
    try_cast(fields[11] AS DOUBLE) AS coupon_disc,
    try_cast(fields[12] AS DOUBLE) AS coupon_match_disc
FROM checked_records
WHERE reason IS NULL

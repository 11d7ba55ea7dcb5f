SELECT file_id,
    count(*) - count(reason) AS accepted,
    count(reason) AS rejected,
    coalesce(
        sum(try_cast(try_cast(fields[6] AS DOUBLE) AS DECIMAL(18, 2))) FILTER (reason IS NULL), 0
    )::DOUBLE AS sales
FROM checked_records
GROUP BY file_id

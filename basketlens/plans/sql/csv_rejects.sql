SELECT file_id, record_text, reason,
    CASE WHEN reason = 'bad_number' THEN unfit_column END AS bad_column,
    count(*) AS copies
FROM checked_records
WHERE reason IS NOT NULL
GROUP BY ALL

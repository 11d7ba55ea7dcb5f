WITH old AS (SELECT * FROM transaction_data),
new AS (
    SELECT * EXCLUDE (batch_id) FROM refresh_lines SEMI JOIN owners USING (batch_id, day)
),
added AS (FROM new EXCEPT ALL FROM old),
removed AS (FROM old EXCEPT ALL FROM new)
SELECT day, batch_id,
    (SELECT count(*) FROM old WHERE day = o.day) AS lines_before,
    (SELECT count(*) FROM new WHERE day = o.day) AS lines_after,
    (SELECT count(*) FROM added WHERE day = o.day) AS lines_added,
    (SELECT count(*) FROM removed WHERE day = o.day) AS lines_removed,
    (
        (SELECT coalesce(sum(paid), 0) FROM reloaded WHERE day = o.day AND batch_id = o.batch_id)
        - (SELECT coalesce(sum(paid), 0) FROM lines WHERE day = o.day)
    )::DOUBLE AS sales_change
FROM owners o

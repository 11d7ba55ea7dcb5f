WITH volumes AS (
    SELECT store_id, day, count(*) AS n
    FROM transaction_data
    WHERE store_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT a.store_id, a.day + 1 AS first_day,
        coalesce(b.day - 1, (SELECT max(day) FROM volumes)) AS last_day, b.day IS NULL AS is_open
    FROM volumes a ASOF LEFT JOIN volumes b ON a.store_id = b.store_id AND a.day < b.day
)
SELECT *,
    (SELECT sum(n) FROM volumes WHERE store_id = g.store_id) / (SELECT sum(n) FROM volumes)
    * (SELECT coalesce(sum(n), 0) FROM volumes WHERE day BETWEEN first_day AND last_day)
        AS expected_lines
FROM gaps g
WHERE first_day <= last_day

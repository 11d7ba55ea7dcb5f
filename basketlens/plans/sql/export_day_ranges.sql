SELECT format('day{}-day{}_transactions.csv', range_start, range_start + 27) AS folder_name,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS line_count,
    count(DISTINCT basket_id) AS baskets,
    sum(paid)::DOUBLE AS sales
FROM (SELECT *, (floor((day - 1) / 28) * 28 + 1)::INT AS range_start FROM lines)
WHERE day IS NOT NULL
GROUP BY range_start

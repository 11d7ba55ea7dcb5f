SELECT basket_id,
    count(DISTINCT household_key) AS households,
    count(DISTINCT day) AS day_count,
    count(DISTINCT store_id) AS stores,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS line_count,
    sum(paid)::DOUBLE AS sales
FROM lines
WHERE basket_id IS NOT NULL
GROUP BY basket_id
HAVING households > 1 OR day_count > 1 OR stores > 1

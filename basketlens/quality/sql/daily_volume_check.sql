WITH days AS (
    SELECT day, count(line_no) AS line_count, count(DISTINCT store_id) AS stores
    FROM (SELECT unnest(generate_series(min(day), max(day)))::INT AS day FROM lines)
    LEFT JOIN lines USING (day)
    GROUP BY day
)
SELECT *,
    median(line_count) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_lines,
    line_count / nullif(usual_lines, 0) AS volume_ratio
FROM days

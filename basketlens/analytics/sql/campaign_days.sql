FROM (
    SELECT description, campaign, start_day, end_day,
        unnest(generate_series(opens, closes))::INT AS day
    FROM periods
)
WHERE day BETWEEN (SELECT min(day) FROM lines) AND (SELECT max(day) FROM lines)

WITH responses AS (
    SELECT campaign, household_key, min(day) AS first_response FROM matched GROUP BY ALL
)
SELECT a.campaign, a.day,
    (row_number() OVER (PARTITION BY a.campaign ORDER BY a.day))::INT AS day_no,
    count(*) FILTER (first_response = a.day) AS new_responders,
    count(first_response) AS responders_to_date,
    responders_to_date / (SELECT nullif(count(*), 0) FROM contacts c WHERE c.campaign = a.campaign)
        AS response_rate
FROM active a LEFT JOIN responses r ON r.campaign = a.campaign AND first_response <= a.day
GROUP BY a.campaign, a.day

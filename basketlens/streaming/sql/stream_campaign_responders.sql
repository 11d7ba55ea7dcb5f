SELECT campaign,
    count(DISTINCT household_key) AS responders,
    count(*) AS matched_lines,
    min(day) AS first_day,
    max(day) AS last_day,
    responders / (SELECT count(*) FROM contacts c WHERE c.campaign = m.campaign) AS response_rate
FROM matched m
GROUP BY campaign

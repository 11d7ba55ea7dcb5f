SELECT description, age_desc, income_desc,
    count(*) AS contacts,
    count(*) FILTER (is_answered) AS answered,
    answered / count(*) AS response_rate
FROM answers
JOIN (SELECT campaign, min(description) AS description FROM campaign_desc GROUP BY campaign)
    USING (campaign)
LEFT JOIN demographics USING (household_key)
GROUP BY description, age_desc, income_desc

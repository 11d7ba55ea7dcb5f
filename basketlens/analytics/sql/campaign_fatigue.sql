WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY opens, campaign) AS place
    FROM answers JOIN (SELECT campaign, min(day) AS opens FROM active GROUP BY ALL) USING (campaign)
)
SELECT place::INT AS contact_no,
    EXISTS (
        FROM numbered e
        WHERE e.household_key = n.household_key AND e.place < n.place AND e.is_answered
    ) AS answered_before,
    count(*) AS contacts,
    count(*) FILTER (is_answered) AS answered,
    answered / count(*) AS response_rate
FROM numbered n
GROUP BY contact_no, answered_before

WITH spans AS (SELECT campaign, min(day) AS opens, max(day) AS closes FROM active GROUP BY ALL),
spend AS (
    SELECT campaign, household_key,
        sum(if(day < opens AND day >= opens - (closes - opens + 1), paid, 0)) AS earlier,
        sum(if(day BETWEEN opens AND closes, paid, 0)) AS during
    FROM spans JOIN lines ON household_key IS NOT NULL
    GROUP BY ALL
),
sides AS (
    FROM spend LEFT JOIN (SELECT *, true AS listed FROM contacts) USING (campaign, household_key)
)
SELECT campaign,
    count(listed) AS targeted,
    count(*) - count(listed) AS controls,
    sum(earlier) FILTER (listed) / targeted AS targeted_before,
    sum(during) FILTER (listed) / targeted AS targeted_during,
    sum(earlier) FILTER (listed IS NULL) / controls AS control_before,
    sum(during) FILTER (listed IS NULL) / controls AS control_during,
    (targeted_during - targeted_before) - (control_during - control_before) AS lift
FROM sides
GROUP BY campaign

WITH exposed AS (
    SELECT household_key, day, campaign,
        day - dense_rank() OVER (PARTITION BY household_key ORDER BY day) AS spell,
        count(*) OVER (PARTITION BY household_key, day) AS running
    FROM contacts JOIN active USING (campaign)
),
spells AS (
    SELECT household_key,
        min(day) AS first_day,
        max(day) AS last_day,
        count(DISTINCT campaign) AS campaigns,
        max(running) AS peak_campaigns
    FROM exposed
    GROUP BY household_key, spell
)
SELECT s.*, coalesce(sum(paid), 0)::DOUBLE AS sales
FROM spells s
LEFT JOIN lines l ON l.household_key = s.household_key AND l.day BETWEEN first_day AND last_day
GROUP BY ALL

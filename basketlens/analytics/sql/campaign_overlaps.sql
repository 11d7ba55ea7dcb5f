FROM (
    SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS overlap_days
    FROM active a JOIN active b ON a.day = b.day AND a.campaign < b.campaign
    GROUP BY ALL
)
JOIN (
    SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS households
    FROM contacts a JOIN contacts b USING (household_key)
    GROUP BY ALL
) USING (campaign_a, campaign_b)

SELECT campaign, unnest(generate_series(opens, closes))::INT AS day, household_key
FROM periods LEFT JOIN campaign_table USING (campaign)

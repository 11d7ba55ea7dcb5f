SELECT household_key, day, campaign,
    coalesce(bought, 0) AS coupon_lines,
    coalesce(logged, 0) AS log_rows,
    CASE WHEN logged IS NULL THEN 'purchases_only' WHEN bought IS NULL THEN 'log_only' ELSE 'both'
    END AS status
FROM (SELECT household_key, day, campaign, count(*) AS bought FROM matched GROUP BY ALL)
FULL JOIN (SELECT household_key, day, campaign, count(*) AS logged FROM coupon_redempt GROUP BY ALL)
    USING (household_key, day, campaign)
WHERE household_key IS NOT NULL AND day IS NOT NULL AND campaign IS NOT NULL

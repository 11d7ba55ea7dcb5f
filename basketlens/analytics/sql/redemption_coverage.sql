WITH users AS (SELECT household_key FROM lines WHERE is_coupon),
logged AS (SELECT household_key FROM coupon_redempt)
SELECT (SELECT count(DISTINCT household_key) FROM lines) AS households,
    (SELECT count(DISTINCT household_key) FROM users) AS coupon_households,
    (SELECT count(DISTINCT household_key) FROM logged) AS logged_households,
    (SELECT count(household_key) FROM (FROM users EXCEPT FROM logged)) AS missing_households,
    (SELECT count(household_key) FROM (FROM logged EXCEPT FROM users)) AS log_only_households

WITH trips AS (
    SELECT list(DISTINCT manufacturer) AS makers,
        list(DISTINCT manufacturer) FILTER (is_coupon) AS coupon_makers,
        lag(makers) OVER in_order AS previous,
        lead(makers) OVER in_order AS upcoming
    FROM lines JOIN products USING (product_id)
    WHERE quantity > 0 AND COLUMNS('^(household_key|commodity_desc|manufacturer|day)$') IS NOT NULL
    GROUP BY household_key, commodity_desc, day
    WINDOW in_order AS (PARTITION BY household_key, commodity_desc ORDER BY day)
)
SELECT manufacturer,
    coalesce(manufacturer IN coupon_makers, false) AS with_coupon,
    count(*) AS purchases,
    count(*) FILTER (manufacturer NOT IN previous) AS switches,
    count(upcoming) FILTER (manufacturer NOT IN previous) AS followed_switches,
    count(*) FILTER (manufacturer NOT IN previous AND manufacturer IN upcoming) AS stayed,
    switches / purchases AS switch_rate,
    stayed / nullif(followed_switches, 0) AS stay_rate
FROM (SELECT *, unnest(makers) AS manufacturer FROM trips WHERE previous IS NOT NULL)
GROUP BY manufacturer, with_coupon

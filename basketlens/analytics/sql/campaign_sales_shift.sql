WITH spans AS (
    SELECT campaign, min(day) AS opens, max(day) AS closes, closes - opens + 1 AS days
    FROM active
    GROUP BY campaign
),
observed AS (
    SELECT campaign,
        count(*) FILTER (day BETWEEN opens - days AND opens - 1) AS seen_before,
        count(*) FILTER (day BETWEEN opens AND closes) AS seen_during,
        count(*) FILTER (day BETWEEN closes + 1 AND closes + days) AS seen_after
    FROM spans, (SELECT unnest(generate_series(min(day), max(day))) AS day FROM lines)
    GROUP BY campaign
),
offers AS (FROM coupon LEFT JOIN products USING (product_id))
SELECT campaign,
    CASE
        WHEN EXISTS (FROM offers WHERE campaign = s.campaign AND product_id = l.product_id)
            THEN 'offered'
        WHEN EXISTS (FROM offers WHERE campaign = s.campaign AND commodity_desc = p.commodity_desc)
            THEN 'same_commodity'
        ELSE 'other'
    END AS product_group,
    sum(if(day < opens, paid, 0))::DOUBLE AS sales_before,
    sum(if(day BETWEEN opens AND closes, paid, 0))::DOUBLE AS sales_during,
    sum(if(day > closes, paid, 0))::DOUBLE AS sales_after,
    min(seen_before) AS days_before,
    min(seen_during) AS days_during,
    min(seen_after) AS days_after,
    sales_before / nullif(days_before, 0) AS daily_before,
    sales_during / nullif(days_during, 0) AS daily_during,
    sales_after / nullif(days_after, 0) AS daily_after
FROM lines l
JOIN contacts USING (household_key)
JOIN spans s USING (campaign)
JOIN observed USING (campaign)
LEFT JOIN products p USING (product_id)
WHERE day BETWEEN opens - days AND closes + days
GROUP BY campaign, product_group

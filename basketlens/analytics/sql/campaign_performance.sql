SELECT campaign, description,
    (SELECT count(*) FROM contacts c WHERE c.campaign = d.campaign) AS targeted,
    count(DISTINCT household_key) AS responders,
    responders / (SELECT nullif(count(*), 0) FROM contacts c WHERE c.campaign = d.campaign)
        AS response_rate,
    count(DISTINCT basket_id) AS baskets,
    count(line_no) AS line_count,
    coalesce(sum(paid), 0)::DOUBLE AS sales,
    coalesce(sum(coupon_off), 0)::DOUBLE AS coupon_disc
FROM (SELECT campaign, min(description) AS description FROM campaign_desc GROUP BY campaign) d
LEFT JOIN attributed USING (campaign)
WHERE campaign IS NOT NULL
GROUP BY campaign, description

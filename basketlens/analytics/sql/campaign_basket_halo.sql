SELECT b.campaign,
    count(DISTINCT basket_id) AS baskets,
    sum(if(l.campaign = b.campaign, paid, 0))::DOUBLE AS own_sales,
    sum(if(l.campaign <> b.campaign, paid, 0))::DOUBLE AS other_campaign_sales,
    sum(if(l.campaign IS NULL, paid, 0))::DOUBLE AS halo_sales,
    sum(paid) / count(DISTINCT basket_id) AS avg_basket_value
FROM (SELECT DISTINCT campaign, basket_id FROM attributed WHERE campaign IS NOT NULL) b
JOIN attributed l USING (basket_id)
GROUP BY b.campaign

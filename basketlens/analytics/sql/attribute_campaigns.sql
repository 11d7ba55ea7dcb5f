SELECT household_key, product_id, day,
    count(DISTINCT line_no) AS coupon_lines,
    count(DISTINCT campaign) AS candidates,
    string_agg(DISTINCT campaign, ',' ORDER BY campaign) AS campaign_list
FROM lines LEFT JOIN match_rows USING (line_no)
WHERE is_coupon
GROUP BY ALL

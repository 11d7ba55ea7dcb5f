SELECT n AS match_rows, campaigns,
    count(*) AS line_count,
    sum(paid)::DOUBLE AS sales,
    count(*) * greatest(n - 1, 0) AS extra_rows,
    (sum(paid) * greatest(n - 1, 0))::DOUBLE AS extra_sales
FROM (
    SELECT paid, count(campaign) AS n, count(DISTINCT campaign) AS campaigns
    FROM lines LEFT JOIN match_rows USING (line_no)
    WHERE is_coupon
    GROUP BY line_no, paid
)
GROUP BY n, campaigns

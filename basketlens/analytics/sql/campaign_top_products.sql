SELECT campaign,
    (row_number() OVER (PARTITION BY campaign ORDER BY sum(paid) DESC, product_id))::INT
        AS product_rank,
    product_id,
    count(*) AS line_count,
    count(DISTINCT household_key) AS households,
    sum(paid)::DOUBLE AS sales
FROM attributed
WHERE campaign IS NOT NULL
GROUP BY campaign, product_id
QUALIFY product_rank <= 10

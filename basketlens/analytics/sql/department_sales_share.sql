SELECT department,
    sum(paid)::DOUBLE AS sales,
    sales / nullif((SELECT sum(paid) FROM lines), 0) AS share,
    (rank() OVER (ORDER BY sum(paid) DESC))::INT AS sales_rank
FROM lines LEFT JOIN products USING (product_id)
GROUP BY department

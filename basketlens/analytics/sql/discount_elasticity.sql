WITH observed AS (
    SELECT product_id, ln(sum(quantity)) AS y, ln(sum(sales_value) / sum(quantity)) AS x
    FROM transaction_data
    WHERE product_id IS NOT NULL AND week_no IS NOT NULL
        AND quantity > 0 AND sales_value > 0 AND isfinite(sales_value)
    GROUP BY product_id, week_no
),
centred AS (
    SELECT product_id, x - avg(x) OVER own AS x, y - avg(y) OVER own AS y
    FROM observed
    WINDOW own AS (PARTITION BY product_id)
)
SELECT commodity_desc,
    count(DISTINCT product_id) AS products,
    count(*) AS observations,
    CASE WHEN sum(x * x) >= 0.000001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN products USING (product_id)
WHERE commodity_desc IS NOT NULL
GROUP BY commodity_desc

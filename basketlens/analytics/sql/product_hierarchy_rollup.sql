WITH nodes AS (
    SELECT 3 - bit_count(grouping(department, commodity_desc, sub_commodity_desc))::INT AS depth,
        department, commodity_desc, sub_commodity_desc,
        count(*) AS line_count,
        count(DISTINCT basket_id) AS baskets,
        sum(paid)::DOUBLE AS sales,
        sum(if(is_coupon, paid, 0))::DOUBLE AS coupon_sales
    FROM lines LEFT JOIN products USING (product_id)
    GROUP BY ROLLUP (department, commodity_desc, sub_commodity_desc)
    HAVING line_count > 0
)
SELECT n.*, n.sales / nullif(p.sales, 0) AS parent_share
FROM nodes n
LEFT JOIN nodes p ON p.depth = n.depth - 1
    AND p.department IS NOT DISTINCT FROM if(n.depth > 1, n.department, NULL)
    AND p.commodity_desc IS NOT DISTINCT FROM if(n.depth > 2, n.commodity_desc, NULL)

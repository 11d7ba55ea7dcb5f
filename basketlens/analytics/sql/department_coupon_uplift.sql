WITH departments AS (
    SELECT department,
        count(DISTINCT basket_id) FILTER (basket_with_disc) AS baskets_with,
        count(DISTINCT basket_id) FILTER (NOT basket_with_disc) AS baskets_without,
        sum(paid) FILTER (basket_with_disc) AS paid_with,
        sum(paid) FILTER (NOT basket_with_disc) AS paid_without
    FROM flagged_lines LEFT JOIN products USING (product_id)
    WHERE basket_id IS NOT NULL
    GROUP BY department
)
SELECT department, baskets_with, baskets_without,
    paid_with / baskets_with AS avg_with,
    paid_without / baskets_without AS avg_without,
    paid_with * baskets_without > paid_without * baskets_with AS is_higher
FROM departments

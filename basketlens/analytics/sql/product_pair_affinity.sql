WITH held AS (
    SELECT basket_id, product_id, basket_with_disc,
        count(*) OVER (PARTITION BY product_id) AS holding
    FROM flagged_lines
    WHERE basket_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY basket_id, product_id, basket_with_disc
)
SELECT a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets,
    count(*) FILTER (a.basket_with_disc) AS coupon_baskets,
    a.holding AS baskets_a,
    b.holding AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket_id) FROM lines) / (a.holding * b.holding) AS lift
FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 5

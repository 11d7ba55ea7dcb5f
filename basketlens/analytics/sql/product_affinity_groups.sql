WITH RECURSIVE held AS (
    SELECT basket_id, product_id, count(*) OVER (PARTITION BY product_id) AS holding
    FROM transaction_data
    WHERE basket_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY basket_id, product_id
),
linked AS (
    SELECT a.product_id, b.product_id AS partner
    FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.holding, b.holding
    HAVING count(*) >= 5 AND 20 * count(*) >= a.holding + b.holding - count(*)
),
reached AS (
    SELECT product_id, partner FROM linked
    UNION
    SELECT r.product_id, l.partner FROM reached r JOIN linked l ON l.product_id = r.partner
)
SELECT product_id,
    min(partner) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM linked l WHERE l.product_id = r.product_id) AS links
FROM reached r
GROUP BY product_id

SELECT basket_with_disc,
    count(*) AS baskets,
    sum(basket_paid)::DOUBLE AS sales,
    sales / count(*) AS avg_basket_value
FROM baskets
GROUP BY basket_with_disc

SELECT * EXCLUDE (line_no, is_coupon, paid, retail_off, coupon_off, match_off, start_day),
    basket_id IS NOT NULL AND bool_or(is_coupon) OVER basket AS basket_with_disc,
    basket_id IS NOT NULL AND count(campaign) OVER basket > 0 AS basket_with_camp
FROM lines LEFT JOIN match_rows USING (line_no)
WHERE day BETWEEN 500 AND 504
WINDOW basket AS (PARTITION BY basket_id)

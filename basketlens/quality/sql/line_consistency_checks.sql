SELECT store_id,
    count(*) AS line_count,
    count(*) FILTER (day NOT BETWEEN 7 * week_no - 6 AND 7 * week_no) AS wrong_week,
    count(*) FILTER (trans_time NOT BETWEEN 0 AND 2359 OR trans_time % 100 > 59) AS impossible_time,
    count(*) FILTER (quantity > 0 AND paid < 0 OR quantity < 0 AND paid > 0) AS opposite_signs,
    count(*) FILTER (quantity = 0 AND paid <> 0) AS sales_without_quantity,
    count(*) FILTER (match_off <> 0 AND coupon_disc = 0) AS match_without_coupon,
    count(*) FILTER (is_coupon AND sign(coupon_disc) = sign(quantity)) AS coupon_adds_to_price
FROM lines
GROUP BY store_id

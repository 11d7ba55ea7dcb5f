SELECT household_key, basket_id, day, product_id, sales_value, coupon_disc, campaign
FROM attributed
WHERE is_coupon

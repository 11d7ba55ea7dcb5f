SELECT attribute_name, attribute_value, basket_with_disc,
    count(DISTINCT household_key) AS households,
    count(DISTINCT basket_id) AS baskets,
    sum(paid)::DOUBLE AS sales,
    sales / nullif(baskets, 0) AS avg_basket_value
FROM (FROM flagged_lines LEFT JOIN demographics USING (household_key))
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
    age_desc, marital_status_code, income_desc, homeowner_desc, hh_comp_desc, household_size_desc,
    kid_category_desc
))
GROUP BY attribute_name, attribute_value, basket_with_disc

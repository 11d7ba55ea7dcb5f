WITH RECURSIVE cells AS (
    SELECT campaign, age_desc, income_desc,
        count(*) - count(listed) AS controls,
        count(listed) AS targeted
    FROM (SELECT DISTINCT campaign FROM campaign_table)
    JOIN demographics ON campaign IS NOT NULL
    LEFT JOIN (SELECT *, true AS listed FROM contacts) USING (campaign, household_key)
    GROUP BY campaign, age_desc, income_desc
),
raked AS (
    SELECT *, 1::DOUBLE AS weight, true AS by_age, 0 AS step FROM cells
    UNION ALL
    SELECT campaign, age_desc, income_desc, controls, targeted,
        weight * coalesce(sum(targeted) OVER band / nullif(sum(weight * controls) OVER band, 0), 1),
        NOT by_age,
        step + 1
    FROM raked
    WHERE step < 40
    WINDOW band AS (PARTITION BY campaign, if(by_age, age_desc, income_desc))
)
SELECT * EXCLUDE (by_age, step) FROM raked WHERE step = 40 AND controls > 0

WITH keyed AS (
    SELECT 'campaign_desc' AS table_name, campaign AS key_value, to_json(t) AS whole
    FROM campaign_desc t
    UNION ALL SELECT 'hh_demographic', household_key, to_json(t) FROM hh_demographic t
    UNION ALL SELECT 'product', product_id, to_json(t) FROM product t
),
repeated AS (
    SELECT table_name, key_value, count(*) AS copies, list(DISTINCT whole) AS variants
    FROM keyed
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING copies > 1
)
SELECT table_name, key_value, copies, len(variants) AS versions,
    coalesce(array_to_string([
        name FOR name IN json_keys(variants[1])
        IF len(list_distinct([json_extract(v, name)::VARCHAR FOR v IN variants])) > 1
    ], ','), '') AS differing_columns
FROM repeated

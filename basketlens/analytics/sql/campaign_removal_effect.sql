WITH RECURSIVE on_path AS (
    SELECT *
    FROM answers JOIN (SELECT campaign, min(day) AS opens FROM active GROUP BY ALL) USING (campaign)
    QUALIFY count(*) FILTER (is_answered) OVER (
        PARTITION BY household_key ORDER BY opens, campaign
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
),
states AS (
    SELECT campaign, count(*) AS paths, count(*) FILTER (is_answered) AS successes
    FROM on_path
    GROUP BY campaign
    UNION ALL
    SELECT NULL, count(DISTINCT household_key), 0 FROM on_path
),
steps AS (
    SELECT previous, campaign, count(*) AS taken
    FROM (
        SELECT campaign,
            lag(campaign) OVER (PARTITION BY household_key ORDER BY opens, campaign) AS previous
        FROM on_path
    )
    GROUP BY ALL
),
-- The chance of being in each state, step by step, with one campaign removed or none.
walks (removed, state, chance) AS (
    SELECT campaign, NULL::VARCHAR, 1::DOUBLE FROM states
    UNION ALL
    SELECT w.removed, t.campaign, sum(w.chance * t.taken / s.paths)
    FROM walks w
    JOIN states s ON s.campaign IS NOT DISTINCT FROM w.state
    JOIN steps t ON t.previous IS NOT DISTINCT FROM w.state
    WHERE t.campaign IS DISTINCT FROM w.removed
    GROUP BY w.removed, t.campaign
),
outcomes AS (
    SELECT removed, sum(chance * successes / nullif(paths, 0)) AS success
    FROM walks JOIN states ON campaign IS NOT DISTINCT FROM state
    GROUP BY removed
)
SELECT campaign, paths, successes,
    1 - success / (SELECT nullif(success, 0) FROM outcomes WHERE removed IS NULL) AS removal_effect
FROM states JOIN outcomes ON removed = campaign

WITH entries AS (
    SELECT uid, product_code AS tier, min(start_date)::DATE AS entered,
           list_position(['TIER1', 'TIER2', 'TIER3', 'TIER4', 'TOP'], product_code) AS step
    FROM member_subscription
    JOIN product_catalog USING (product_id)
    WHERE uid IS NOT NULL AND start_date::DATE <= DATE '2025-06-16'
    GROUP BY uid, product_code
),
spells AS (
    SELECT e.tier, min(higher.entered) AS moved,
           (coalesce(moved, DATE '2025-06-16') - e.entered)::INTEGER AS days
    FROM entries e
    LEFT JOIN entries higher ON higher.uid = e.uid AND higher.step > e.step
    WHERE e.step BETWEEN 1 AND 4
    GROUP BY e.uid, e.tier, e.entered
    HAVING moved IS NULL OR moved > e.entered
),
counts AS (
    SELECT tier, days,
           (sum(count(*)) OVER (PARTITION BY tier ORDER BY days DESC))::BIGINT AS at_risk,
           count(moved) AS upgraded, count(*) - count(moved) AS censored
    FROM spells
    GROUP BY tier, days
)
SELECT *, 1 - product(1 - upgraded / at_risk) OVER (PARTITION BY tier ORDER BY days)
    AS upgraded_share
FROM counts

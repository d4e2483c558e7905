WITH spells AS (
    SELECT uid, start_date,
           if(status = 1, 'infinity'::TIMESTAMP, least(end_date, date_modified)) AS ends,
           coalesce(list_position(['TOP', 'TIER4', 'TIER3', 'TIER2', 'TIER1'], product_code), 6)
               AS place
    FROM member_subscription
    LEFT JOIN product_catalog USING (product_id)
    WHERE uid IS NOT NULL AND start_date IS NOT NULL
),
instants AS (
    SELECT uid, unnest(generate_series(
        date_trunc('month', min(start_date)) - INTERVAL 1 MONTH, TIMESTAMP '2025-06-01',
        INTERVAL 1 MONTH
    )) AS instant
    FROM spells
    GROUP BY uid
),
states AS (
    SELECT uid, instant, coalesce(
        ['TOP', 'TIER4', 'TIER3', 'TIER2', 'TIER1', 'other'][
            min(place) FILTER (start_date <= instant AND instant < ends)
        ],
        if(min(start_date) <= instant, 'former', 'none')
    ) AS state
    FROM instants JOIN spells USING (uid)
    GROUP BY uid, instant
)
SELECT a.instant::DATE AS month, a.state AS from_state, b.state AS to_state, count(*) AS members
FROM states a
JOIN states b ON b.uid = a.uid AND b.instant = a.instant + INTERVAL 1 MONTH
WHERE b.state <> 'none'
GROUP BY ALL

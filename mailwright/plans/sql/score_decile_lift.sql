WITH tiled AS (
    SELECT run_ts, uid,
           ntile(10) OVER (PARTITION BY run_ts ORDER BY max(score) DESC, uid)::INTEGER AS tile
    FROM ${score_entries}
    WHERE run_ts IS NOT NULL AND score IS NOT NULL
    GROUP BY run_ts, uid
),
counted AS (
    SELECT run_ts, tile, count(DISTINCT t.uid) AS members, count(DISTINCT e.uid) AS mailed,
           count(DISTINCT e.uid) FILTER (clicked >= 1) AS clickers
    FROM tiled t
    LEFT JOIN email_activity e
           ON e.uid = t.uid AND e.send_ts >= run_ts AND e.send_ts < run_ts + INTERVAL 28 DAY
    GROUP BY ALL
)
SELECT *, clickers / nullif(mailed, 0) AS click_rate FROM counted

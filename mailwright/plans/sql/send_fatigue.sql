WITH sends AS (
    SELECT DISTINCT uid, issue_id, send_ts, date_trunc('week', send_ts) AS week
    FROM email_activity
    WHERE uid IS NOT NULL AND issue_id IS NOT NULL AND send_ts IS NOT NULL
),
objections AS (
    SELECT uid, opt_out_ts AS ts, 'opt_out' AS kind FROM opt_out_event
    UNION
    SELECT uid, click_ts, 'negative'
    FROM link_click JOIN member_account USING (customer_id)
    WHERE contains(url, 'vote=down')
),
marks AS (
    SELECT s.uid, s.week, bool_or(kind = 'opt_out') AS opt_out, bool_or(kind = 'negative') AS negative
    FROM objections o
    ASOF JOIN sends s ON s.uid = o.uid AND s.send_ts <= o.ts
    WHERE o.ts <= s.send_ts + INTERVAL 168 HOURS
    GROUP BY ALL
),
weeks AS (SELECT uid, week, count(*) AS weekly_sends FROM sends GROUP BY ALL),
totals AS (
    SELECT weekly_sends, count(*) AS member_weeks, count(DISTINCT uid) AS members,
           count(*) FILTER (opt_out) AS opt_out_weeks, count(*) FILTER (negative) AS negative_weeks,
           count(*) FILTER (opt_out OR negative) AS objection_weeks
    FROM weeks
    LEFT JOIN marks USING (uid, week)
    GROUP BY weekly_sends
)
SELECT *, opt_out_weeks / member_weeks AS opt_out_rate,
       negative_weeks / member_weeks AS negative_rate,
       (SELECT sum(greatest(w.weekly_sends - t.weekly_sends, 0)) FROM weeks w)::BIGINT
           AS sends_over_cap
FROM totals t

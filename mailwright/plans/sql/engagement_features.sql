SELECT uid,
       (SELECT count(*) FROM email_activity e JOIN mail_issue USING (issue_id)
        WHERE e.uid = a.uid AND clicked >= 1
          AND send_ts >= TIMESTAMP '2025-03-18 12:00:00') AS clicks,
       (SELECT count(*) FROM web_event w
        WHERE w.uid = a.uid AND starts_with(lower(url), '/premium')
          AND event_ts >= TIMESTAMP '2025-04-17') AS visits
FROM ${audience_rows} a
WHERE campaign = 'SummitJun25'

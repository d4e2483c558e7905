SELECT uid, event_ts::DATE AS visit_date, count(*) AS visits, max(event_ts) AS last_visit_ts
FROM web_event
WHERE uid IS NOT NULL AND event_ts IS NOT NULL AND starts_with(lower(url), '/premium')
GROUP BY ALL

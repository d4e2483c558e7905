SELECT campaign, uid, min(click_ts) AS first_click_ts, max(click_ts) AS last_click_ts
FROM ${objections}
GROUP BY ALL

SELECT c.campaign, a.uid,
       (SELECT count(*) FROM email_activity e JOIN mail_issue USING (issue_id)
        WHERE e.uid = a.uid AND clicked >= 1 AND click_date < c.list_build_start_date
          AND send_ts >= c.list_build_start_date - 90
          AND send_ts < c.list_build_start_date) AS clicks,
       (SELECT count(*) FROM web_event w
        WHERE w.uid = a.uid AND starts_with(lower(url), '/premium')
          AND event_ts >= c.list_build_start_date - 60
          AND event_ts < c.list_build_start_date) AS visits
FROM campaign_audience a
JOIN sales_campaign c USING (sales_campaign_id)
WHERE c.list_build_start_date IS NOT NULL

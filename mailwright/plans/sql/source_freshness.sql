SELECT 'crm' AS source_name, count(seen) AS dated_rows, min(seen) AS oldest, max(seen) AS newest
FROM (SELECT unnest(emails).crm_updated_at AS seen FROM member_account)
UNION ALL
SELECT 'scores', count(seen), min(seen), max(seen)
FROM (SELECT unnest(scores).run_ts AS seen FROM member_account)
UNION ALL
SELECT 'email_activity', count(send_ts), min(send_ts), max(send_ts) FROM email_activity
UNION ALL
SELECT 'link_click', count(click_ts), min(click_ts), max(click_ts) FROM link_click
UNION ALL
SELECT 'web_event', count(event_ts), min(event_ts), max(event_ts) FROM web_event
UNION ALL
SELECT 'member_subscription', count(date_modified), min(date_modified), max(date_modified)
FROM member_subscription
UNION ALL
SELECT 'ledger_line', count(order_date), min(order_date), max(order_date) FROM ledger_line
UNION ALL
SELECT 'sync_log', count(date_created), min(date_created), max(date_created) FROM sync_log

SELECT l.order_item_id, l.deliver_to_uid AS uid, k.issue_id,
       min(k.click_ts) AS first_click_ts, max(k.click_ts) AS last_click_ts
FROM ledger_line l
JOIN link_click k
  ON k.user_id = l.deliver_to_uid AND k.source_code = l.source_code
 AND k.click_ts BETWEEN l.order_date - INTERVAL 7 DAY AND l.order_date
WHERE l.transaction_name = 'Payment' AND l.order_item_id IS NOT NULL AND k.issue_id IS NOT NULL
GROUP BY ALL

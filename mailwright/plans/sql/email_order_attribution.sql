SELECT s.send_date, s.issue_id, s.issue_name, s.subject, s.uid, s.opened, s.clicked, k.source_code,
       sum(o.orders)::BIGINT AS orders, sum(o.cash)::DECIMAL(28, 2) AS cash
FROM ${sends_of_campaigns} s
LEFT JOIN ${issue_sources} k USING (issue_id)
LEFT JOIN campaign_order o USING (campaign, uid, source_code)
WHERE s.campaign = 'HarborMay25'
GROUP BY ALL

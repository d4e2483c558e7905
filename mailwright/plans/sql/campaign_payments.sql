-- The last upsell campaign's payment lines, with the buyer's treatment.
SELECT l.*, p.product_name, a.treatment, c.start_date
FROM ledger_line l
JOIN product_catalog p USING (product_id)
JOIN sales_campaign c ON c.campaign = 'HarborMay25' AND l.order_date >= c.start_date
LEFT JOIN campaign_audience a
       ON a.sales_campaign_id = c.sales_campaign_id AND a.uid = l.deliver_to_uid
WHERE l.transaction_name = 'Payment' AND l.transaction_id IS NOT NULL
  AND contains(lower(l.promotion_name), 'window') AND NOT contains(l.promotion_name, 'ADDON')

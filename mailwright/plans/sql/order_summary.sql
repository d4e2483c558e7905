SELECT o.*, a.treatment, a.offer
FROM campaign_order o
JOIN sales_campaign c USING (campaign)
JOIN campaign_audience a USING (sales_campaign_id, uid)
WHERE contains(lower(o.description), 'window')
  AND c.list_build_start_date >= DATE '2024-06-16' AND c.email_name <> 'Nurture'

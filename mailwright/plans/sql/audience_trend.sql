SELECT sales_campaign_id, campaign_name, start_date,
       count(*) FILTER (contains(lower(treatment), 'unscored')) AS unscored,
       count(*) FILTER (can_mail = 1 AND treatment IS NOT NULL) AS mailed
FROM sales_campaign
JOIN campaign_audience USING (sales_campaign_id)
WHERE contains(lower(campaign_name), 'nurture') AND start_date >= DATE '2025-01-01'
GROUP BY sales_campaign_id, campaign_name, start_date
HAVING unscored > 0 OR mailed > 0

SELECT captured.*, a.treatment, a.offer
FROM ${first_click_captures} captured
JOIN sales_campaign c USING (campaign)
JOIN campaign_audience a USING (sales_campaign_id, uid)
WHERE c.list_build_start_date >= DATE '2024-06-16' AND c.email_name <> 'Nurture'

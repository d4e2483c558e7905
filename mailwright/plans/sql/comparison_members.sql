-- The profiled members of the last upsell campaign and of those it is compared with.
WITH main AS (SELECT * FROM sales_campaign WHERE campaign = 'HarborMay25'),
roles AS (
    SELECT 'Main' AS campaign_type, sales_campaign_id FROM main
    UNION ALL SELECT 'Comp1', comparison_id_1 FROM main WHERE has_comparison = 1
    UNION ALL SELECT 'Comp2', comparison_id_2 FROM main WHERE has_comparison = 1
)
SELECT 'HarborMay25' AS main_campaign, c.campaign AS reference_campaign, campaign_type,
       a.uid AS audience_uid, unnest(a.profile), a.offer, a.treatment, a.attrs['level'] AS level,
       captured.uid AS capture_uid, captured.days_since_lb_start
FROM roles
JOIN sales_campaign c USING (sales_campaign_id)
JOIN campaign_audience a USING (sales_campaign_id)
LEFT JOIN ${first_click_captures} captured
       ON captured.campaign = c.campaign AND captured.uid = a.uid
WHERE a.profile IS NOT NULL

WITH latest AS (
    SELECT * FROM sales_campaign
    WHERE contains(lower(campaign_name), 'nurture')
    ORDER BY start_date DESC NULLS LAST, sales_campaign_id DESC
    LIMIT 5
)
SELECT sales_campaign_id, campaign_name, start_date, campaign = 'NurtureMay25' AS is_this_campaign,
       count(DISTINCT uid) AS members
FROM latest
JOIN campaign_audience USING (sales_campaign_id)
WHERE iid IS NOT NULL
GROUP BY ALL

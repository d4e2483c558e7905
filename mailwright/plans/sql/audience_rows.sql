-- Every audience row with the code of its campaign.
SELECT c.campaign, a.*
FROM campaign_audience a
JOIN sales_campaign c USING (sales_campaign_id)

SELECT sales_campaign_id, uid, can_mail,
       if(campaign = 'NurtureMay25',
          if(attrs['send_bucket'] = '1st', 'first_mail', NULL), treatment) AS treatment,
       offer
FROM campaign_audience
LEFT JOIN sales_campaign USING (sales_campaign_id)

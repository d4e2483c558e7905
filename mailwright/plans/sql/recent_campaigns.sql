SELECT c.sales_campaign_id, row_number() OVER (ORDER BY c.sales_campaign_id DESC)::INTEGER AS place,
       c.campaign, c.campaign_name, c.email_name, c.start_date,
       one.campaign AS comparison_1, two.campaign AS comparison_2
FROM sales_campaign c
LEFT JOIN sales_campaign one ON c.has_comparison = 1 AND one.sales_campaign_id = c.comparison_id_1
LEFT JOIN sales_campaign two ON c.has_comparison = 1 AND two.sales_campaign_id = c.comparison_id_2
QUALIFY place <= 10

SELECT * EXCLUDE (level)
FROM ${comparison_members}
WHERE EXISTS (FROM sales_campaign WHERE campaign = 'HarborMay25' AND has_comparison = 1)

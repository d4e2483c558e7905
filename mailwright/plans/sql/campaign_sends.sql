SELECT * EXCLUDE (campaign_name, list_build_start_date, issue_name, subject)
FROM ${sends_of_campaigns}
WHERE campaign = 'HarborMay25'

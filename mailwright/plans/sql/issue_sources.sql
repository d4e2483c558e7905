SELECT DISTINCT issue_id, source_code
FROM link_click
WHERE utm_campaign = 'harbormay25' AND issue_id IS NOT NULL AND source_code IS NOT NULL

SELECT DISTINCT ON (campaign, uid) * EXCLUDE (last_load)
FROM ${capture_evidence}
ORDER BY click_date, issue_id

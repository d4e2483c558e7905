-- How many differently named nurture emails each member has had.
SELECT uid, count(DISTINCT issue_name) AS sends
FROM email_activity
JOIN mail_issue USING (issue_id)
WHERE starts_with(issue_name, 'BE-') AND contains(lower(issue_name), 'nurture')
GROUP BY uid

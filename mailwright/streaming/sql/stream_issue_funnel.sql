SELECT issue_id, send_date, count(DISTINCT uid) AS recipients,
       count(DISTINCT uid) FILTER (opened = 1) AS openers,
       count(DISTINCT uid) FILTER (clicked = 1) AS clickers
FROM email_activity
JOIN mail_issue USING (issue_id)
WHERE uid IS NOT NULL AND send_date IS NOT NULL AND subject IS NOT NULL
  AND mailing_family IN ('Premium', 'Acquisition') AND contains(issue_name, 'BE-')
GROUP BY ALL

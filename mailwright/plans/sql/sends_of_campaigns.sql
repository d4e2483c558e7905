-- Every send, once for each campaign that it belongs to.
SELECT c.campaign, c.campaign_name, c.list_build_start_date, i.issue_name, i.subject, e.*
FROM email_activity e
JOIN mail_issue i USING (issue_id)
JOIN sales_campaign c ON lower(c.email_name) = lower(split_part(i.issue_name, '-', 4))
WHERE e.send_date BETWEEN c.list_build_start_date AND c.end_date
  AND i.subject IS NOT NULL
  AND i.mailing_family IN ('Premium', 'Acquisition')
  AND contains(i.issue_name, 'BE-')

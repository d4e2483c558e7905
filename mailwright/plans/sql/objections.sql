-- Every thumbs-down click, once for each campaign and member that it speaks for.
SELECT c.campaign, m.uid, k.click_ts
FROM link_click k
JOIN mail_issue i USING (issue_id)
JOIN sales_campaign c ON split_part(c.email_name, '_', 1) = split_part(i.issue_name, '-', 4)
JOIN member_account m USING (customer_id)
WHERE contains(k.url, 'vote=down') AND i.subject IS NOT NULL AND starts_with(i.issue_name, 'BE-')
  AND c.email_name IS NOT NULL

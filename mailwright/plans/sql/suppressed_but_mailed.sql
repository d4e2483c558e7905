SELECT campaign, uid, treatment, count(DISTINCT issue_id) AS issues,
       min(send_date) AS first_send_date, max(send_date) AS last_send_date
FROM ${audience_rows}
JOIN ${sends_of_campaigns} USING (campaign, uid)
WHERE can_mail = 0
GROUP BY ALL

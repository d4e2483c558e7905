SELECT if(eligible = 1 AND email_valid = 1, 'Y', 'N') AS mailable, member_status,
       count(DISTINCT uid) AS members
FROM ${eligible_rows}
WHERE campaign = 'NurtureMay25'
GROUP BY ALL

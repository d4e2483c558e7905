SELECT uid, eligible, if(eligible = 1, 1, can_mail) AS can_mail
FROM ${eligible_rows}
WHERE campaign = 'SummitJun25'

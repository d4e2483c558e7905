SELECT suppressions['new_member'] AS new_member, can_mail, treatment, count(*) AS members
FROM ${audience_rows}
WHERE campaign = 'HarborMay25'
GROUP BY ALL

SELECT treatment, offer, attrs['arm'] AS arm, count(*) AS members
FROM ${audience_rows}
WHERE campaign = 'HarborMay25' AND can_mail = 1
GROUP BY ALL

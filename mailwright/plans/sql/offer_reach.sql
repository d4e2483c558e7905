SELECT offer, iid, count(DISTINCT uid) AS members
FROM ${audience_rows}
WHERE campaign = 'HarborMay25'
GROUP BY ALL

SELECT issue_id, send_date, issue_name, subject, count(DISTINCT uid) AS recipients,
       count(DISTINCT uid) FILTER (opened = 1) AS openers,
       count(DISTINCT uid) FILTER (clicked = 1) AS clickers
FROM ${sends_of_campaigns}
WHERE campaign = 'HarborMay25'
GROUP BY ALL

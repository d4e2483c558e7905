WITH stages AS (
    SELECT campaign, send_date, uid AS recipient,
           if(opened = 1, uid, NULL) AS opener, if(clicked = 1, uid, NULL) AS clicker
    FROM ${sends_of_campaigns}
)
SELECT d.campaign, d.send_date,
       count(DISTINCT recipient) FILTER (s.send_date = d.send_date) AS recipients,
       count(DISTINCT opener) FILTER (s.send_date = d.send_date) AS openers,
       count(DISTINCT clicker) FILTER (s.send_date = d.send_date) AS clickers,
       count(DISTINCT recipient) AS recipients_so_far,
       count(DISTINCT opener) AS openers_so_far,
       count(DISTINCT clicker) AS clickers_so_far
FROM (SELECT DISTINCT campaign, send_date FROM stages) d
JOIN stages s ON s.campaign = d.campaign AND s.send_date <= d.send_date
GROUP BY d.campaign, d.send_date

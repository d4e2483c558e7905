SELECT offer, count(DISTINCT uid) AS members,
       count(DISTINCT uid) FILTER (can_mail = 1) AS mailable_members,
       count(DISTINCT uid) FILTER (can_mail = 1 AND iid IS NOT NULL) AS delivered_members
FROM campaign_audience
GROUP BY offer

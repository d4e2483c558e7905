SELECT o.product_name, o.description, sum(o.orders)::BIGINT AS orders,
       sum(o.cash)::DECIMAL(28, 2) AS cash
FROM (SELECT uid, unnest(cohorts) AS cohort FROM member_account)
JOIN ${audience_rows} a USING (uid)
JOIN campaign_order o USING (uid)
WHERE cohort = 'spring_gift' AND o.campaign = 'HarborMay25'
  AND a.campaign = 'LagoonApr25' AND a.can_mail = 1 AND a.offer = 'offer_2'
GROUP BY ALL

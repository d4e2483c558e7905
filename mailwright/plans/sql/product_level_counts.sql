SELECT can_mail, treatment, offer, product_level, count(*) AS subscriptions
FROM ${audience_rows}
JOIN member_subscription USING (uid)
JOIN product_catalog USING (product_id)
WHERE campaign = 'HarborMay25' AND is_subscription = 1
GROUP BY ALL

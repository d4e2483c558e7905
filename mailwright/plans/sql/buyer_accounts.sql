WITH buyers AS (
    SELECT uid, sum(orders)::BIGINT AS net_orders
    FROM campaign_order
    WHERE campaign = 'HarborMay25'
    GROUP BY uid
)
SELECT uid, net_orders, contact.account_id
FROM buyers
LEFT JOIN (SELECT uid, unnest(emails) AS contact FROM member_account) USING (uid)
WHERE net_orders > 0

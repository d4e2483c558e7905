-- Every audience row with what the member bought in that campaign.
SELECT a.*, coalesce(o.net_orders > 0, false) AS bought, coalesce(o.cash, 0) AS cash
FROM ${audience_rows} a
LEFT JOIN (
    SELECT campaign, uid, sum(orders) AS net_orders, sum(cash) AS cash
    FROM campaign_order GROUP BY ALL
) o USING (campaign, uid)

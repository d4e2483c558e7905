WITH members AS ${comparison_members},
events AS (
    SELECT campaign_type, days_since_lb_start AS day_num, 1 AS captures, 0 AS orders, 0 AS cash
    FROM members
    UNION ALL
    SELECT campaign_type, o.sales_day_num + (c.start_date - c.list_build_start_date), 0,
           coalesce(o.orders, 0), coalesce(o.cash, 0)
    FROM members m
    JOIN campaign_order o ON o.campaign = m.reference_campaign AND o.uid = m.audience_uid
    JOIN sales_campaign c ON c.campaign = o.campaign
    WHERE contains(lower(o.description), 'window&')
),
daily AS (
    SELECT campaign_type, day_num, sum(captures)::BIGINT AS captures, sum(orders)::BIGINT AS orders,
           sum(cash)::DECIMAL(28, 2) AS cash
    FROM events
    WHERE day_num IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(captures) OVER so_far)::BIGINT AS running_captures,
       (sum(orders) OVER so_far)::BIGINT AS running_orders,
       (sum(cash) OVER so_far)::DECIMAL(28, 2) AS running_cash
FROM daily
WINDOW so_far AS (PARTITION BY campaign_type ORDER BY day_num)

WITH purchases AS (
    SELECT campaign, uid, sum(orders) > 0 AS bought, sum(cash) AS cash
    FROM campaign_order
    WHERE contains(lower(description), 'window&')
    GROUP BY ALL
),
members AS (
    SELECT campaign, bought, cash, unnest(profile), offer, NULL::VARCHAR AS "all"
    FROM ${audience_rows}
    LEFT JOIN purchases USING (campaign, uid)
    WHERE profile IS NOT NULL
)
SELECT campaign, dimension, dimension_value, count(*) AS members,
       count(*) FILTER (bought) AS buyers, coalesce(sum(cash), 0)::DECIMAL(28, 2) AS cash,
       count(*) FILTER (bought) / count(*) AS conversion
FROM members
UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (
    relationship_type, subscription_marketing, percentile_group, recency_target_group, offer, "all"
))
GROUP BY ALL

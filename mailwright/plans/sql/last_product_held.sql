WITH latest AS (
    SELECT * FROM member_subscription
    QUALIFY date_modified = max(date_modified) OVER (PARTITION BY uid)
)
SELECT product_name, count(DISTINCT uid) AS members
FROM ${audience_rows}
JOIN latest USING (uid)
JOIN product_catalog USING (product_id)
WHERE campaign = 'HarborMay25' AND can_mail = 1 AND treatment = 'former'
GROUP BY ALL

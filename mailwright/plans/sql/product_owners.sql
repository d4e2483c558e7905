SELECT DISTINCT uid, product_code
FROM ${audience_rows}
JOIN member_subscription USING (uid)
JOIN product_catalog USING (product_id)
WHERE campaign = 'SummitJun25' AND status = 1
  AND product_code IN ('TIER1', 'TIER2', 'TIER3', 'TIER4')

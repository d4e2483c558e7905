SELECT uid, count(DISTINCT product_id) AS products
FROM ${product_owners}
JOIN member_subscription USING (uid)
WHERE product_code = 'TIER2' AND status = 1
GROUP BY uid
HAVING products > 1

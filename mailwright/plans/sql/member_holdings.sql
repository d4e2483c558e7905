-- The holding flags of every audience row.
WITH held AS (
    SELECT s.uid, s.product_id, s.start_date, p.product_code,
           lower(p.product_type) = 'subscription' AND lower(p.brand) = 'home'
           AND p.is_subscription = 1 AND p.is_backend = 0
           AND (p.discontinued_date IS NULL OR p.discontinued_date >= DATE '2025-06-16')
           AND p.product_code NOT IN ('QA1', 'QA2', 'LEGACY') AS is_entry
    FROM member_subscription s
    LEFT JOIN product_catalog p USING (product_id)
    WHERE s.status = 1
)
SELECT a.campaign, a.uid,
       (count(DISTINCT product_id) = 1
        AND count(*) FILTER (is_entry AND product_code <> 'TIER2') > 0)::INTEGER AS single_product,
       (count(DISTINCT product_id) FILTER (is_entry) > 1)::INTEGER AS multi_product,
       (count(*) FILTER (start_date >= TIMESTAMP '2024-12-16') > 0)::INTEGER AS recent_subscriber,
       (count(*) FILTER (start_date >= TIMESTAMP '2025-06-02') > 0)::INTEGER AS new_subscriber
FROM ${audience_rows} a
LEFT JOIN held USING (uid)
GROUP BY ALL

WITH periods AS (
    SELECT l.subscription_id, l.period_id, l.period_start, l.period_end, s.uid, s.product_id,
           sum(CASE WHEN txn_type IN (2, 3) THEN amount WHEN txn_type IN (4, 8) THEN -amount END)
               ::DECIMAL(28, 2) AS net_amount,
           (period_end::DATE - period_start::DATE)::INTEGER AS total_days,
           (period_end::DATE - greatest(period_start::DATE, DATE '2025-06-16'))::INTEGER
               AS days_left
    FROM ledger_line l
    JOIN member_subscription s USING (subscription_id)
    WHERE l.item_active = 1 AND l.period_id IS NOT NULL AND l.period_start <> l.period_end
      AND l.period_end > TIMESTAMP '2025-06-16'
      AND s.status = 1 AND s.end_date > TIMESTAMP '2025-06-16'
      AND s.product_id IN (SELECT product_id FROM product_catalog)
    GROUP BY ALL
),
-- Decimals divide as doubles here, so the rounding is done in whole millionths.
scaled AS (SELECT *, (net_amount * 100)::HUGEINT * 10000 * days_left AS millionths FROM periods)
SELECT * EXCLUDE (millionths),
       ((sign(millionths) * sign(total_days)
         * ((2 * abs(millionths) + abs(total_days)) // nullif(2 * abs(total_days), 0)))
           ::DECIMAL(28, 0) * 0.000001)::DECIMAL(28, 6) AS credit
FROM scaled

WITH entries AS (
    SELECT order_id AS order_item_id, coalesce(cash, 0) AS reported, NULL AS booked, true AS listed
    FROM campaign_order
    UNION ALL
    SELECT order_item_id, NULL,
           coalesce(amount_before_taxes * CASE txn_type WHEN 2 THEN 1 WHEN 4 THEN -1 END, 0),
           contains(lower(promotion_name), 'window')
    FROM ledger_line
),
items AS (
    SELECT order_item_id, sum(reported)::DECIMAL(28, 2) AS reported_cash,
           sum(booked)::DECIMAL(28, 2) AS ledger_cash
    FROM entries
    WHERE order_item_id IS NOT NULL
    GROUP BY order_item_id
    HAVING bool_or(listed)
)
SELECT *, (coalesce(reported_cash, 0) - coalesce(ledger_cash, 0))::DECIMAL(28, 2) AS difference,
       CASE WHEN ledger_cash IS NULL THEN 'report_only'
            WHEN reported_cash IS NULL THEN 'ledger_only'
            WHEN reported_cash = ledger_cash THEN 'matched'
            ELSE 'different' END AS outcome
FROM items

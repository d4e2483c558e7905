WITH payments AS (
    SELECT order_item_id, deliver_to_uid AS uid, order_date,
           sum(amount_before_taxes)::DECIMAL(28, 2) AS cash
    FROM ledger_line
    WHERE transaction_name = 'Payment' AND contains(lower(promotion_name), 'window')
      AND NOT contains(promotion_name, 'ADDON')
    GROUP BY ALL
)
SELECT p.*, k.issue_id, k.click_ts
FROM payments p
LEFT JOIN link_click k
       ON k.user_id = p.uid AND k.issue_id IS NOT NULL
      AND k.click_ts BETWEEN p.order_date - INTERVAL 7 DAY AND p.order_date
QUALIFY row_number() OVER (
    PARTITION BY p.order_item_id, p.uid, p.order_date ORDER BY k.click_ts DESC, k.issue_id
) = 1

SELECT p.deliver_to_uid AS uid, p.placed_by_uid, p.treatment, p.product_id, p.product_name,
       p.order_date, p.invoice_item_id, p.promotion_offer_id, p.promotion_name, p.unit_price,
       p.transaction_name, s.subscription_id, p.source_description,
       sum(p.amount_before_taxes)::DECIMAL(28, 2) AS cash
FROM ${campaign_payments} p
LEFT JOIN member_subscription s
       ON s.uid = p.deliver_to_uid AND s.product_id = p.product_id AND s.start_date >= p.start_date
GROUP BY ALL

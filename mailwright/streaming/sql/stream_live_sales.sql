SELECT order_date::DATE AS order_day, product_id, treatment, count(*) AS payments,
       sum(amount_before_taxes)::DECIMAL(28, 2) AS cash
FROM ${campaign_payments}
GROUP BY ALL

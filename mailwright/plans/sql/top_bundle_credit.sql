-- Every member's credit in the direct components of the top bundle.
SELECT uid, count(*) AS periods, sum(credit)::DECIMAL(28, 6) AS credit
FROM ${period_credit}
JOIN product_catalog component USING (product_id)
JOIN product_catalog target ON list_contains(target.component_codes, component.product_code)
WHERE target.product_code = 'TOP' AND target.is_active = 1 AND component.product_code <> 'TOP'
GROUP BY uid

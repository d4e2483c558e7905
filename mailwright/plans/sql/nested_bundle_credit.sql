WITH RECURSIVE holds(bundle_code, product_code) AS (
    SELECT product_code, product_code FROM product_catalog WHERE is_active = 1
    UNION
    SELECT bundle_code, unnest(component_codes) FROM holds JOIN product_catalog USING (product_code)
)
SELECT uid, bundle_code, count(*) AS periods, sum(credit)::DECIMAL(28, 6) AS credit
FROM holds
JOIN product_catalog USING (product_code)
JOIN ${period_credit} USING (product_id)
WHERE uid IS NOT NULL AND product_code <> bundle_code
GROUP BY ALL

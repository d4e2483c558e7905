WITH judged AS (
    SELECT uid, can_mail, product_access['TIER4'] = 1 AS held,
           if(held AND suppressions IS NOT NULL,
              map_concat(suppressions, MAP {'owns_product': 1}), suppressions) AS reasons
    FROM ${audience_rows}
    WHERE campaign = 'SummitJun25'
)
SELECT uid, if(held, 0, can_mail) AS can_mail, reasons['owns_product'] AS owns_product,
       cardinality(reasons)::INTEGER AS reason_count
FROM judged

WITH judged AS (
    SELECT uid, if(single_product = 0, 0, can_mail) AS can_mail,
           if(single_product = 0 AND suppressions IS NOT NULL,
              map_concat(suppressions, MAP {'not_single': 1}), suppressions) AS reasons
    FROM ${audience_rows}
    JOIN ${member_holdings} USING (campaign, uid)
    WHERE campaign = 'NurtureJun25'
)
SELECT uid, can_mail, reasons['not_single'] AS not_single,
       cardinality(reasons)::INTEGER AS reason_count
FROM judged

WITH judged AS (
    SELECT uid, can_mail, list_contains(opt_out_iids, 'IX-NURTURE') AS held,
           if(held AND suppressions IS NOT NULL,
              map_concat(suppressions, MAP {'opt_out': 1}), suppressions) AS reasons
    FROM ${audience_rows}
    LEFT JOIN member_account USING (uid)
    WHERE campaign = 'NurtureJun25'
)
SELECT uid, if(held, 0, can_mail) AS can_mail, reasons['opt_out'] AS opt_out,
       cardinality(reasons)::INTEGER AS reason_count
FROM judged

WITH judged AS (
    SELECT *, can_mail = 1 AND single_product = 1 AND new_subscriber = 1 AS held
    FROM ${audience_rows}
    JOIN ${member_holdings} USING (campaign, uid)
    WHERE campaign = 'SummitJun25'
)
SELECT uid, if(held, 0, can_mail) AS can_mail,
       if(held AND suppressions IS NOT NULL, 1, suppressions['new_member']) AS new_member
FROM judged

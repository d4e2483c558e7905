WITH judged AS (
    SELECT *, can_mail = 1 AND treatment = 'tier_4' AND uid IN (
        SELECT uid FROM campaign_order WHERE campaign = 'LagoonApr25' AND orders > 0
    ) AS held
    FROM ${audience_rows}
    WHERE campaign = 'HarborMay25'
)
SELECT uid, if(held, 0, can_mail) AS can_mail, treatment,
       if(held AND suppressions IS NOT NULL, 1, suppressions['prior_buyer']) AS prior_buyer
FROM judged

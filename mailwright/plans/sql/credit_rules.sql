WITH judged AS (
    SELECT a.*, c.credit,
           CASE WHEN c.credit >= 2993 THEN 'suppressed'
                WHEN c.credit >= 1298 AND a.treatment = 'tier_2' THEN 'upgraded_tier_2'
                WHEN c.credit >= 355 AND regexp_matches(a.treatment, 'tier_1|former|unengaged_kept')
                    THEN 'upgraded_tier_1' END AS outcome
    FROM ${audience_rows} a
    LEFT JOIN ${mailable_credit} c USING (campaign, uid)
    WHERE campaign = 'HarborMay25'
)
SELECT uid, credit, outcome, if(outcome = 'suppressed', 0, can_mail) AS can_mail, treatment,
       CASE outcome WHEN 'upgraded_tier_2' THEN 'offer_4' WHEN 'upgraded_tier_1' THEN 'offer_3'
                    ELSE offer END AS offer
FROM judged

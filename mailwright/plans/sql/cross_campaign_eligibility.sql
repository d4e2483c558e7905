WITH judged AS (
    SELECT campaign, uid, can_mail, eligible AS eligible_here,
           max(eligible) OVER (PARTITION BY uid) AS eligible_anywhere,
           max(if(attrs['single_product'] = '0', 1, 0)) OVER (PARTITION BY uid)
               AS not_single_anywhere
    FROM ${eligible_rows}
)
SELECT uid, eligible_here, eligible_anywhere, not_single_anywhere,
       CASE WHEN not_single_anywhere = 1 THEN 0 WHEN eligible_anywhere = 1 THEN 1 ELSE can_mail END
           AS can_mail,
       (eligible_anywhere = 1 AND eligible_here = 0 AND not_single_anywhere = 0)::INTEGER AS leaked
FROM judged
WHERE campaign = 'NurtureJun25'

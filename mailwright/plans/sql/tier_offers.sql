WITH judged AS (
    SELECT a.*, can_mail = 1 AND treatment IS NULL AS untreated,
           (SELECT max(product_code[5]) FROM ${product_owners} o WHERE o.uid = a.uid) AS tier
    FROM ${audience_rows} a
    WHERE campaign = 'SummitJun25'
)
SELECT uid, can_mail,
       if(untreated, coalesce('tier_' || tier, 'former'), treatment) AS treatment,
       CASE WHEN untreated AND tier = '4' THEN 'report_only'
            WHEN untreated AND tier = '3' THEN 'offer_4'
            WHEN untreated AND tier = '2' THEN 'offer_3'
            WHEN untreated OR (can_mail = 1 AND treatment = 'unengaged_kept') THEN 'offer_2'
            ELSE offer END AS offer,
       if(untreated AND tier IS NULL, 1, 0) AS no_subs
FROM judged

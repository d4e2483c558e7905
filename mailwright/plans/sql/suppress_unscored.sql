WITH judged AS (
    SELECT *, can_mail = 1 AND offer IS NULL AND cardinality(suppressions) = 0 AS held
    FROM ${audience_rows}
    WHERE campaign = 'NurtureMay25'
)
SELECT uid, if(held, 0, can_mail) AS can_mail, if(held, 'unscored', treatment) AS treatment,
       if(held, 1, suppressions['unscored']) AS unscored
FROM judged

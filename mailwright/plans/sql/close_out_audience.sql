WITH judged AS (
    SELECT uid, treatment, iid,
           if(treatment = 'low_held' OR (can_mail = 1 AND treatment IS NULL), 0, can_mail)
               AS can_mail
    FROM ${audience_rows}
    WHERE campaign = 'NurtureMay25'
)
SELECT uid, can_mail, treatment, if(can_mail = 1, 'IX-NURTURE', iid) AS iid FROM judged

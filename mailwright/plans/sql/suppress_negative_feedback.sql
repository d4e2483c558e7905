WITH judged AS (
    SELECT *, can_mail = 1 AND uid IN (
        SELECT uid FROM ${objections} WHERE campaign IN ('HarborMay25', 'LagoonFlashApr25')
    ) AS held
    FROM ${audience_rows}
    WHERE campaign = 'SummitJun25'
)
SELECT uid, if(held, 0, can_mail) AS can_mail, if(held, 'feedback_held', treatment) AS treatment,
       if(held AND suppressions IS NOT NULL, 1, suppressions['negative_feedback'])
           AS negative_feedback
FROM judged

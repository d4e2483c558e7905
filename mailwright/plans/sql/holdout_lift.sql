WITH sides(treatment, experiment, mailed) AS (
    VALUES ('unengaged_kept', 'unengaged', true), ('unengaged_held', 'unengaged', false),
           ('low_mailed', 'low_score', true), ('low_held', 'low_score', false)
)
SELECT campaign, experiment,
       count(*) FILTER (mailed) AS mailed_members,
       count(*) FILTER (mailed AND bought) AS mailed_buyers,
       sum(if(mailed, cash, 0))::DECIMAL(28, 2) AS mailed_cash,
       count(*) FILTER (NOT mailed) AS held_members,
       count(*) FILTER (NOT mailed AND bought) AS held_buyers,
       sum(if(mailed, 0, cash))::DECIMAL(28, 2) AS held_cash,
       avg(bought::INTEGER) FILTER (mailed) - avg(bought::INTEGER) FILTER (NOT mailed)
           AS conversion_lift,
       avg(cash::DOUBLE) FILTER (mailed) - avg(cash::DOUBLE) FILTER (NOT mailed) AS cash_lift
FROM ${member_outcomes}
JOIN sides USING (treatment)
GROUP BY ALL

WITH states AS (
    SELECT campaign, uid, treatment, if(can_mail = 1, 'mailable', 'suppressed') AS state
    FROM ${audience_rows}
)
SELECT coalesce(earlier.state, 'absent') AS from_state, earlier.treatment AS from_treatment,
       coalesce(later.state, 'absent') AS to_state, later.treatment AS to_treatment,
       count(*) AS members
FROM (FROM states WHERE campaign = 'LagoonApr25') earlier
FULL JOIN (FROM states WHERE campaign = 'HarborMay25') later USING (uid)
GROUP BY ALL

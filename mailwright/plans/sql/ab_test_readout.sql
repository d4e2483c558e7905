WITH arms AS (
    SELECT campaign, offer,
           count(*) FILTER (arm = 'test') AS test_members,
           count(*) FILTER (arm = 'test' AND bought) AS test_buyers,
           sum(if(arm = 'test', cash, 0))::DECIMAL(28, 2) AS test_cash,
           count(*) FILTER (arm = 'control') AS control_members,
           count(*) FILTER (arm = 'control' AND bought) AS control_buyers,
           sum(if(arm = 'control', cash, 0))::DECIMAL(28, 2) AS control_cash,
           avg(bought::INTEGER) AS pooled
    FROM (SELECT *, attrs['arm'] AS arm FROM ${member_outcomes})
    WHERE can_mail = 1 AND arm IN ('test', 'control')
    GROUP BY ALL
)
SELECT * EXCLUDE (pooled),
       CASE WHEN test_members > 0 AND control_members > 0 AND pooled NOT IN (0, 1) THEN
           (test_buyers / test_members - control_buyers / control_members)
           / sqrt(pooled * (1 - pooled) * (1 / test_members + 1 / control_members))
       END AS z_score
FROM arms

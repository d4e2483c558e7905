WITH reached AS (
    SELECT campaign, uid, bool_or(opened = 1) AS opened, bool_or(clicked = 1) AS clicked
    FROM ${sends_of_campaigns}
    GROUP BY ALL
)
SELECT m.campaign, m.treatment, count(*) AS members, count(*) FILTER (can_mail = 1) AS mailable,
       count(r.uid) AS reached, count(*) FILTER (r.opened) AS openers,
       count(*) FILTER (r.clicked) AS clickers, count(c.uid) AS captured,
       count(*) FILTER (bought) AS buyers, sum(cash)::DECIMAL(28, 2) AS cash
FROM ${member_outcomes} m
LEFT JOIN reached r USING (campaign, uid)
LEFT JOIN ${first_click_captures} c USING (campaign, uid)
GROUP BY ALL

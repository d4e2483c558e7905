-- The credit towards the top bundle of every campaign's mailable members.
SELECT campaign, uid, treatment, periods, credit
FROM ${audience_rows}
JOIN ${top_bundle_credit} USING (uid)
WHERE can_mail = 1

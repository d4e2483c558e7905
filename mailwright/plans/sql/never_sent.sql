SELECT uid, 0::BIGINT AS sends
FROM ${audience_rows}
ANTI JOIN email_activity USING (uid)
WHERE campaign = 'NurtureJun25' AND can_mail = 1

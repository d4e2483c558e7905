SELECT uid, member_status, treatment, offer, iid, last_engaged_ts, attrs['arm'] AS arm
FROM ${audience_rows}
WHERE campaign = 'HarborMay25' AND can_mail = 1 AND treatment IS NOT NULL
ORDER BY uid
LIMIT 199

SELECT a.uid, a.can_mail, coalesce(attrs['send_count'], h.send_count::VARCHAR) AS send_count,
       coalesce(attrs['send_bucket'], h.send_bucket) AS send_bucket
FROM ${audience_rows} a
LEFT JOIN ${prior_send_history} h ON h.uid = a.uid AND a.attrs IS NOT NULL
WHERE campaign = 'NurtureJun25'

SELECT uid, coalesce(sends, 0) AS send_count, if(send_count = 0, '1st', '2+') AS send_bucket,
       CASE send_count WHEN 0 THEN 'first_mail' WHEN 1 THEN 'second_mail' ELSE treatment END
           AS treatment
FROM ${audience_rows}
LEFT JOIN ${series_send_counts} USING (uid)
WHERE campaign = 'NurtureJun25' AND can_mail = 1

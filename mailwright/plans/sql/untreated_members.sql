SELECT DISTINCT uid, score
FROM ${audience_rows}
LEFT JOIN ${latest_score_entries} USING (uid)
WHERE campaign = 'NurtureMay25' AND can_mail = 1 AND treatment IS NULL

WITH tiled AS (
    SELECT uid, score, ntile(10) OVER (ORDER BY score DESC NULLS LAST, uid)::INTEGER AS tile
    FROM ${audience_rows}
    JOIN ${latest_scores} USING (uid)
    WHERE campaign = 'NurtureJun25' AND can_mail = 1 AND treatment IS NULL
)
SELECT *, CASE WHEN tile <= 4 THEN 'top_scored' END AS treatment FROM tiled

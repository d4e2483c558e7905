WITH latest AS (
    SELECT DISTINCT ON (uid) uid, treatment, offer, attrs['arm'] AS arm,
           can_mail = 1 AND treatment IS NOT NULL AS was_mailed
    FROM campaign_audience
    JOIN sales_campaign USING (sales_campaign_id)
    WHERE campaign IN ('HarborMay25', 'LagoonApr25')
    ORDER BY start_date DESC NULLS LAST, sales_campaign_id DESC
)
SELECT a.uid, a.can_mail, coalesce(m.treatment, a.treatment) AS treatment,
       if(m.uid IS NULL, a.offer, m.offer) AS offer,
       if(attrs IS NULL, NULL, coalesce(attrs['arm'], m.arm)) AS arm
FROM ${audience_rows} a
LEFT JOIN latest m ON m.uid = a.uid AND m.was_mailed AND a.can_mail = 1 AND a.treatment IS NULL
WHERE campaign = 'SummitJun25'

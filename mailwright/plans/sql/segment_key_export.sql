WITH members AS (
    SELECT uid, offer, attrs['arm'] AS arm,
           row_number() OVER (PARTITION BY offer ORDER BY uid) AS place
    FROM ${audience_rows}
    WHERE campaign = 'HarborMay25' AND can_mail = 1
),
levels(offer, level) AS (VALUES ('offer_2', 'L2'), ('offer_3', 'L3'), ('report_only', 'L4')),
arms(arm, suffix) AS (VALUES ('test', 'Test'), ('control', 'Ctrl'))
SELECT uid, level AS segment_key, 1 AS key_value, NULL AS external_id
FROM members JOIN levels USING (offer)
WHERE level <> 'L2' OR place % 2 = 1
UNION ALL
SELECT uid, level || suffix, 1, lower(account_guid)
FROM members JOIN levels USING (offer) JOIN arms USING (arm) JOIN member_account USING (uid)
WHERE level <> 'L4'

WITH members AS (
    SELECT lower(account_guid) AS external_id, offer, product_access
    FROM ${audience_rows}
    JOIN member_account USING (uid)
    WHERE campaign = 'HarborMay25' AND can_mail = 1
),
ladder(offer, aid, product_code) AS (
    VALUES ('offer_4', 1, 'TIER4'), ('offer_3', 2, 'TIER3'), ('offer_2', 3, 'TIER2')
)
SELECT 'offers' AS list_name, external_id, aid FROM members JOIN ladder USING (offer)
UNION
SELECT 'owners', external_id, 4 FROM members WHERE offer = 'report_only'
UNION
SELECT 'owners', external_id, 5 FROM members JOIN ladder USING (offer)
WHERE product_access[product_code] = 1

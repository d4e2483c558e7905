SELECT uid
FROM ${audience_rows}
WHERE campaign = 'HarborMay25' AND can_mail = 1 AND offer = 'offer_3' AND treatment = 'tier_2'

SELECT uid, single_product, multi_product, recent_subscriber
FROM ${member_holdings}
WHERE campaign = 'SummitJun25'

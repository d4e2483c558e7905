WITH judged AS (
    SELECT a.uid, a.attrs,
           CASE WHEN h.single_product = 0 THEN 'not_single'
                WHEN a.attrs IS NULL OR NOT map_contains(a.attrs, 'single_product') THEN 'inserted'
                WHEN a.attrs['single_product'] = '1' THEN 'present'
                ELSE 'conflict' END AS outcome
    FROM ${audience_rows} a
    JOIN ${member_holdings} h USING (campaign, uid)
    WHERE campaign = 'NurtureJun25'
)
SELECT uid, outcome, if(outcome = 'inserted', '1', attrs['single_product']) AS single_product,
       (coalesce(cardinality(attrs), 0) + if(outcome = 'inserted', 1, 0))::INTEGER AS attr_count
FROM judged

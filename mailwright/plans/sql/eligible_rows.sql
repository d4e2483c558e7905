-- Every audience row with whether it passes the eligibility rules.
SELECT *,
       coalesce(top_tier_sub = 0 AND is_canadian = 0 AND staff_email = 0 AND fe_former = 0
                AND nevermail = 0 AND bouncer = 0 AND admin_blocked = 0 AND complainer = 0
                AND privacy_opt_out = 0 AND on_special_offers = 0 AND snoozed = 0
                AND last_engaged_ts >= TIMESTAMP '2024-06-16'
                AND cardinality(suppressions) = 0, false)::INTEGER AS eligible
FROM campaign_audience
LEFT JOIN (SELECT sales_campaign_id, campaign FROM sales_campaign) USING (sales_campaign_id)

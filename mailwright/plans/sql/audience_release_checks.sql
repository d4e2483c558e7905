WITH counted AS (
    SELECT sales_campaign_id, count(*) AS audience_rows,
           count(*) FILTER (can_mail = 1 AND treatment IS NULL) AS untreated,
           count(*) FILTER (can_mail = 1 AND treatment IS NOT NULL AND iid IS NULL) AS missing_iid,
           count(*) FILTER (can_mail = 1 AND 1 IN (
               top_tier_sub, is_canadian, staff_email, fe_former, nevermail, bouncer, admin_blocked,
               complainer, privacy_opt_out, on_special_offers, snoozed
           )) AS excluded,
           count(*) FILTER (can_mail = 1 AND cardinality(suppressions) > 0) AS suppressed,
           count(*) FILTER (can_mail = 1 AND account_guid IS NULL) AS no_account,
           count(*) FILTER (iid IS NOT NULL AND (can_mail IS DISTINCT FROM 1 OR treatment IS NULL))
               AS stray_iid
    FROM campaign_audience
    LEFT JOIN member_account USING (uid)
    GROUP BY ALL
)
SELECT sales_campaign_id, check_name, violations, audience_rows, violations = 0 AS passed
FROM counted
UNPIVOT (
    violations FOR check_name
    IN (untreated, missing_iid, excluded, suppressed, no_account, stray_iid)
)

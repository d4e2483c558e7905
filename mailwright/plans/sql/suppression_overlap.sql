WITH blocked AS (
    SELECT sales_campaign_id, uid, blocker
    FROM campaign_audience
    UNPIVOT (raised FOR blocker IN (
        top_tier_sub, is_canadian, staff_email, fe_former, nevermail, bouncer, admin_blocked,
        complainer, privacy_opt_out, on_special_offers, snoozed
    ))
    WHERE raised = 1
    UNION ALL
    SELECT sales_campaign_id, uid, 'reason:' || unnest(map_keys(suppressions))
    FROM campaign_audience
)
SELECT sales_campaign_id, blocker, count(*) AS members,
       count(*) FILTER (blockers = 1) AS sole_members
FROM (SELECT *, count(*) OVER (PARTITION BY sales_campaign_id, uid) AS blockers FROM blocked)
GROUP BY ALL

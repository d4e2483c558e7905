WITH judged AS (
    SELECT a.*, lower(account_guid) AS external_id,
           coalesce(can_mail = 1 AND uid IN (
               SELECT uid FROM ${objections} WHERE campaign IN ('HarborMay25', 'LagoonFlashApr25')
           ), false) AS objected,
           coalesce(list_contains(opt_out_iids, 'IX-HARBOR') OR uid IN (
               SELECT uid FROM opt_out_event WHERE iid = 'IX-HARBOR'
           ), false) AS opted_out
    FROM ${audience_rows} a
    LEFT JOIN member_account USING (uid)
    WHERE campaign = 'HarborMay25'
),
rules(offer, aid, product_code) AS (
    VALUES ('offer_4', 1, NULL), ('offer_3', 2, NULL), ('offer_2', 3, NULL),
           ('report_only', 4, NULL),
           ('offer_4', 5, 'TIER4'), ('offer_3', 5, 'TIER3'), ('offer_2', 5, 'TIER2')
),
listed AS (
    SELECT external_id, array_to_string(list_sort(list(DISTINCT aid)), ',') AS aids
    FROM judged
    JOIN rules USING (offer)
    WHERE can_mail = 1 AND NOT (objected OR opted_out)
      AND (product_code IS NULL OR product_access[product_code] = 1)
    GROUP BY external_id
)
SELECT uid, if(objected OR opted_out, 0, j.can_mail) AS can_mail,
       if(objected, 'feedback_held', treatment) AS treatment, offer,
       if(j.can_mail = 1 AND (objected OR opted_out), NULL, iid) AS iid,
       CASE WHEN objected THEN 'negative_feedback'
            WHEN opted_out AND j.can_mail = 1 THEN 'opt_out' END AS stopped_by,
       if(suppressions IS NULL, NULL, coalesce(array_to_string(list_sort(list_distinct(
           map_keys(suppressions)
           || [if(objected, 'negative_feedback', NULL), if(opted_out, 'opt_out', NULL)]
       )), ','), '')) AS reasons,
       aids
FROM judged j
LEFT JOIN listed USING (external_id)

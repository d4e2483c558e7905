WITH base AS (
    SELECT DISTINCT ON (campaign, uid) *
    FROM ${capture_evidence}
    WHERE last_load IS NULL OR last_load < DATE '2025-05-19'
    ORDER BY click_date, issue_id
)
SELECT merged.*,
       CASE WHEN base.uid IS NULL THEN 'inserted'
            WHEN base.issue_id <> merged.issue_id OR base.click_date <> merged.click_date
                THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM ${first_click_captures} merged
LEFT JOIN base ON base.campaign = merged.campaign AND base.uid = merged.uid

WITH wanted AS (
    SELECT lower(account_guid) AS account_id
    FROM ${audience_rows}
    JOIN member_account USING (uid)
    WHERE campaign = 'NurtureMay25' AND can_mail = 1 AND iid = 'IX-NURTURE'
      AND account_guid IS NOT NULL
),
present AS (SELECT account_id FROM ${platform_membership} WHERE iid = 'IX-NURTURE' AND is_member)
SELECT account_id, 1 AS add_or_remove FROM (FROM wanted EXCEPT FROM present)
UNION ALL
SELECT account_id, 0 FROM (FROM present EXCEPT FROM wanted)

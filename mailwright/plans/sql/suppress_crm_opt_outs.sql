WITH contacts AS (SELECT uid, unnest(emails) AS contact FROM member_account),
judged AS (
    SELECT *, uid IN (
        SELECT uid FROM contacts
        WHERE contact.email IN (
            SELECT contact.email FROM contacts
            WHERE contact.crm_nevermail IS NOT NULL OR contact.crm_opt_out IS NOT NULL
        )
    ) AS held
    FROM ${audience_rows}
    WHERE campaign = 'NurtureJun25'
)
SELECT uid, if(held, 0, can_mail) AS can_mail,
       if(held AND suppressions IS NOT NULL, 1, suppressions['crm_opt_out']) AS crm_opt_out
FROM judged

WITH RECURSIVE contacts AS (SELECT uid, unnest(emails) AS contact FROM member_account),
addresses AS (
    SELECT DISTINCT uid, lower(trim(contact.email, ' ')) AS email
    FROM contacts
    WHERE email NOT IN ('', 'none@example.invalid')
),
reaches(uid, other) AS (
    SELECT uid, uid FROM member_account
    UNION
    SELECT r.uid, theirs.uid
    FROM reaches r
    JOIN addresses mine ON mine.uid = r.other
    JOIN addresses theirs ON theirs.email = mine.email
)
SELECT uid, min(other) AS group_uid, count(*) AS group_size,
       bool_or(other IN (
           SELECT uid FROM contacts
           WHERE contact.crm_nevermail IS NOT NULL OR contact.crm_opt_out IS NOT NULL
       )) AS group_opted_out
FROM reaches
GROUP BY uid

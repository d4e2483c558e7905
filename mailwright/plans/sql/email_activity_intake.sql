WITH judged AS (
    SELECT load_date,
           CASE WHEN uid IS NULL THEN 'missing_uid'
                WHEN issue_id IS NULL OR issue_id NOT IN (SELECT issue_id FROM mail_issue)
                    THEN 'unknown_issue'
                WHEN send_date IS NULL OR send_ts IS NULL THEN 'missing_time'
                WHEN coalesce(opened, 2) NOT IN (0, 1) OR coalesce(clicked, 2) NOT IN (0, 1)
                    THEN 'bad_flag'
                WHEN clicked = 1 AND (click_date IS NULL OR click_date < send_date) THEN 'bad_click'
                WHEN row_number() OVER (
                    PARTITION BY uid, issue_id, send_date, send_ts, opened, clicked, click_date,
                                 load_date
                ) > 1 THEN 'repeat'
                ELSE 'accepted' END AS outcome
    FROM email_activity
)
SELECT load_date, outcome, count(*) AS row_count FROM judged GROUP BY ALL

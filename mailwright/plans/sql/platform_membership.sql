-- The last add or remove of every interaction and account.
SELECT iid, lower(account_id) AS account_id, add_or_remove = 1 AS is_member,
       date_created AS changed_at
FROM sync_log
WHERE add_or_remove IN (0, 1) AND iid IS NOT NULL AND account_id IS NOT NULL
  AND date_created IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY iid, lower(account_id)
    ORDER BY date_created DESC, id DESC NULLS LAST, add_or_remove
) = 1

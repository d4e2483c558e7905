SELECT (SELECT max(id) + 1 FROM sync_log) AS id, account_id, iid, 0 AS add_or_remove,
       TIMESTAMP '2025-06-16 12:00:00' AS date_created, NULL::TIMESTAMP AS date_processed
FROM sync_log l
WHERE l.iid = 'IX-NURTURE' AND l.add_or_remove = 1
QUALIFY l.date_created::DATE = max(l.date_created::DATE) OVER ()

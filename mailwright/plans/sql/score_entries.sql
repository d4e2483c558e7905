-- Every score entry, with NaN read as null.
SELECT uid, entry.run_ts, entry.model_id,
       CASE WHEN NOT isnan(entry.value) THEN entry.value END AS score
FROM (SELECT uid, unnest(scores) AS entry FROM member_account)

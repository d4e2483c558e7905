SELECT * FROM ${score_entries} QUALIFY run_ts = max(run_ts) OVER ()

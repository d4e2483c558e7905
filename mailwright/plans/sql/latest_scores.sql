SELECT uid, score, model_id
FROM ${latest_score_entries}
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY score DESC NULLS LAST, model_id DESC NULLS LAST
) = 1

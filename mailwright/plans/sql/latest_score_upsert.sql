SELECT uid, (s.uid IS NOT NULL)::INTEGER AS matched,
       if(attrs IS NULL, NULL, coalesce(s.score, a.model_score)) AS model_score,
       if(attrs IS NULL, NULL, coalesce(s.model_id, a.model_id)) AS model_id,
       cardinality(attrs)::INTEGER
           + (s.score IS NOT NULL AND NOT map_contains(attrs, 'model_score'))::INTEGER
           + (s.model_id IS NOT NULL AND NOT map_contains(attrs, 'model_id'))::INTEGER AS attr_count
FROM ${typed_attributes} a
LEFT JOIN ${latest_scores} s USING (uid)
WHERE campaign = 'NurtureMay25'

SELECT uid, send_count, attrs['send_bucket'] AS send_bucket, model_score, model_id
FROM ${typed_attributes}
WHERE campaign = 'NurtureMay25' AND can_mail = 1 AND send_count IN (0, 1)

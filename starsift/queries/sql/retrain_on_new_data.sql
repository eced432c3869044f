SELECT *, bool_or(awaits_training) OVER () AS retrain_due
FROM (
    SELECT marker_id, processed_at,
        first(model_id ORDER BY saved_at, model_id) AS first_model_id,
        first_model_id IS NULL AND coalesce(total_records > 0, true) AS awaits_training
    FROM $markers LEFT JOIN (FROM saved_models SEMI JOIN model_terms USING (model_id)) ON saved_at >= processed_at
    WHERE processed_at IS NOT NULL
    GROUP BY marker_id, processed_at, total_records
)

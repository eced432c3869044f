-- A relation (doc, text) with its margin under every saved model.
SELECT docs.*, model_id, intercept + coalesce(term_sum, 0) AS z,
    model_id = (SELECT model_id FROM $latest_model) AS is_latest
FROM (SELECT *, unnest((SELECT list(model_id) FROM saved_models)) AS scored_by FROM $value) AS docs
JOIN saved_models ON scored_by = model_id
LEFT JOIN (
    SELECT doc, model_id, sum(feature_value * weight) AS term_sum FROM $model_features($value) GROUP BY ALL
) USING (doc, model_id)

WITH texts AS $request_texts
SELECT doc AS request_id, term, occurrences, feature_value
FROM $model_features(texts) SEMI JOIN $latest_model USING (model_id)

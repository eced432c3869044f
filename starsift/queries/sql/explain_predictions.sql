WITH texts AS $request_texts
SELECT doc AS request_id,
    (row_number() OVER (PARTITION BY doc ORDER BY abs(feature_value * weight) DESC, term))::INTEGER AS term_rank,
    term, feature_value * weight AS contribution, count(*) OVER (PARTITION BY doc) AS known_terms
FROM $model_features(texts) SEMI JOIN $latest_model USING (model_id)
QUALIFY term_rank <= 3

-- The features of a relation (doc, text) under every saved model.
SELECT doc, model_id, term, occurrences, weight,
    raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc, model_id)) AS feature_value
FROM (SELECT *, (1 + ln(occurrences)) * idf AS raw FROM $terms($value) JOIN model_terms USING (term))

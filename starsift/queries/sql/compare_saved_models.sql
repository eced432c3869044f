WITH texts AS $curated_texts,
confusion AS (
    SELECT model_id,
        count(*) FILTER (target = 1 AND z > 0) AS true_positives,
        count(*) FILTER (target = 0 AND z > 0) AS false_positives,
        count(*) FILTER (target = 0 AND z <= 0) AS true_negatives,
        count(*) FILTER (target = 1 AND z <= 0) AS false_negatives,
        (true_positives + true_negatives) / nullif(count(doc), 0) AS accuracy
    FROM saved_models SEMI JOIN model_terms USING (model_id) LEFT JOIN $margins(texts) USING (model_id)
    GROUP BY model_id
)
SELECT model_id, coalesce(terms, 0) AS term_count, confusion.* EXCLUDE (model_id),
    accuracy IS NOT NULL
        AND row_number() OVER (ORDER BY accuracy DESC NULLS LAST, saved_at DESC, model_id DESC) = 1 AS is_best
FROM saved_models
LEFT JOIN (SELECT model_id, count(*) AS terms FROM model_terms GROUP BY model_id) USING (model_id)
LEFT JOIN confusion USING (model_id)

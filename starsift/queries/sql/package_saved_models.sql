WITH texts AS $request_texts,
verdicts AS (SELECT doc, model_id, CASE WHEN $cleaned(text) != '' THEN z END AS z FROM $margins(texts)),
trials AS (
    SELECT model_id, term_count, (SELECT count(*) FROM stop_words) AS stop_word_count,
        count(*) FILTER (z > 0) AS positives,
        count(*) FILTER (z <= 0) AS negatives,
        count(doc) FILTER (z IS NULL) AS unscored,
        avg(100 / (1 + exp(-abs(z)))) AS mean_confidence
    FROM (SELECT model_id, count(*) AS term_count FROM model_terms GROUP BY model_id)
    LEFT JOIN verdicts USING (model_id)
    GROUP BY model_id, term_count
)
SELECT model_id, term_count IS NOT NULL AS packaged, trials.* EXCLUDE (model_id)
FROM saved_models LEFT JOIN trials USING (model_id)

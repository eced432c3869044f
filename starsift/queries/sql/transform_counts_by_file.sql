WITH raw AS $raw_records,
fates AS (
    SELECT file_name, CASE
        WHEN raw.review_title IS NULL OR raw.review_text IS NULL THEN 'incomplete'
        WHEN labelled.id IS NULL THEN 'duplicate'
        WHEN labelled.sentiment_label = -1 THEN 'neutral'
        ELSE coalesce(kept.sentiment_text, 'same_id')
    END AS fate
    FROM raw
    LEFT JOIN $labelled(raw) AS labelled USING (file_name, row_id)
    LEFT JOIN $transformed(raw) AS kept USING (file_name, row_id)
)
SELECT file_name, count(*) AS rows_in,
    count(*) FILTER (fate = 'incomplete') AS incomplete,
    count(*) FILTER (fate = 'duplicate') AS duplicates,
    count(*) FILTER (fate = 'neutral') AS neutral,
    count(*) FILTER (fate = 'same_id') AS same_id,
    count(*) FILTER (fate IN ('Positive', 'Negative')) AS rows_out,
    count(*) FILTER (fate = 'Positive') AS positives,
    count(*) FILTER (fate = 'Negative') AS negatives
FROM fates
GROUP BY file_name

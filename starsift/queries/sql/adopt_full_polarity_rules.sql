WITH by_full_rules AS (SELECT * REPLACE (true AS special) FROM $raw_records),
winners AS (
    FROM (
        SELECT *, 'old' AS rules FROM $transform_raw_reviews
        UNION ALL BY NAME
        SELECT *, 'new' AS rules FROM $transformed(by_full_rules)
    )
    WHERE greatest(rating, review_count) <= 2147483647
    QUALIFY file_name = max(file_name) OVER (PARTITION BY rules, id)
)
SELECT id,
    CASE
        WHEN o.row_id IS NULL THEN 'added'
        WHEN n.row_id IS NULL THEN 'removed'
        WHEN o.sentiment_label != n.sentiment_label THEN 'relabelled'
        WHEN o.row_id != n.row_id THEN 'replaced'
        WHEN o.polarity_score != n.polarity_score THEN 'rescored'
    END AS outcome,
    o.row_id AS old_row_id, n.row_id AS new_row_id, o.polarity_score AS old_score, n.polarity_score AS new_score
FROM (FROM winners WHERE rules = 'old') AS o FULL JOIN (FROM winners WHERE rules = 'new') AS n USING (id)
WHERE outcome IS NOT NULL

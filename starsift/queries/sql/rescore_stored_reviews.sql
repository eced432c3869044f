WITH texts AS (SELECT id AS doc, coalesce(full_review, '') AS text, false AS special FROM stored_reviews)
SELECT id, new.polarity_score, new.sentiment_label, new.sentiment_text,
    CASE new.sentiment_label WHEN -1 THEN 'removed' WHEN old.sentiment_label THEN 'kept' ELSE 'relabelled' END AS outcome
FROM stored_reviews AS old JOIN $polarity(texts) AS new ON id = doc

WITH texts AS $request_texts
SELECT doc AS request_id, sent_at, model_id,
    CASE WHEN $cleaned(text) != '' THEN if(z > 0, 'POSITIVE', 'NEGATIVE') END AS sentiment,
    CASE WHEN sentiment IS NOT NULL THEN 100 / (1 + exp(-abs(z))) END AS confidence
FROM $margins(texts)
WHERE is_latest

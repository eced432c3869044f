WITH texts AS $review_texts
SELECT id, model_id, 1 / (1 + exp(-z)) AS probability, (z > 0)::INTEGER AS prediction,
    if(sentiment_label IN (0, 1), prediction = sentiment_label, NULL) AS agrees_with_lexicon
FROM $margins(texts) JOIN stored_reviews ON doc = id
WHERE is_latest

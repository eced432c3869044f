SELECT id, full_review, rating, polarity_score, sentiment_label FROM stored_reviews ORDER BY id LIMIT 50000

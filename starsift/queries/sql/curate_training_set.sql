SELECT id, coalesce(full_review, '') AS full_review, (rating >= 4)::INTEGER AS target
FROM stored_reviews
WHERE NOT isnan(polarity_score) AND (rating >= 4 AND polarity_score > 0.1 OR rating <= 2 AND polarity_score < -0.1)

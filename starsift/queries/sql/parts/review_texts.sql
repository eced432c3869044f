SELECT id AS doc, full_review AS text FROM stored_reviews

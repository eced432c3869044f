WITH texts AS $review_texts
SELECT doc AS id, term, words, occurrences FROM $terms(texts)

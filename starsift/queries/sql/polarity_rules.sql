WITH texts AS (
    SELECT row_id AS doc, concat(review_title, ' ', review_text) AS text, false AS special FROM raw_reviews
)
SELECT doc AS row_id, polarity_score FROM $polarity(texts)

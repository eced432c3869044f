-- Each file's first record of each review, parsed and scored.
WITH firsts AS (
    FROM $value
    WHERE review_title IS NOT NULL AND review_text IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY file_name, reviewer_name, review_date, review_text)
),
reviews AS (SELECT *, row_id || '/' || file_name AS doc FROM $parsed(firsts)),
texts AS (SELECT doc, full_review AS text, special FROM reviews)
FROM reviews JOIN $polarity(texts) USING (doc)

-- The stored reviews after a relation of table rows is applied in the order of file and line.
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name NULLS FIRST, line_no) AS version
    FROM (SELECT *, []::VARCHAR[] AS absent_columns FROM stored_reviews UNION ALL BY NAME FROM $value)
)
SELECT id,
    last(reviewer_name ORDER BY version) AS reviewer_name,
    last(country ORDER BY version) FILTER ('country' NOT IN absent_columns) AS country,
    last(review_count ORDER BY version) FILTER ('review_count' NOT IN absent_columns) AS review_count,
    last(review_date ORDER BY version) AS review_date,
    last(rating ORDER BY version) FILTER ('rating' NOT IN absent_columns) AS rating,
    last(review_title ORDER BY version) AS review_title,
    last(review_text ORDER BY version) AS review_text,
    last(date_of_experience ORDER BY version)
        FILTER ('date_of_experience' NOT IN absent_columns) AS date_of_experience,
    last(full_review ORDER BY version) AS full_review,
    last(polarity_score ORDER BY version) AS polarity_score,
    last(sentiment_label ORDER BY version) AS sentiment_label,
    last(sentiment_text ORDER BY version) AS sentiment_text
FROM versions
GROUP BY id

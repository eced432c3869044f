SELECT row_id, file_name, reviewer_name, review_title, count(*) OVER same AS copies,
    min(arrived_at) OVER same AS first_arrival, max(arrived_at) OVER same AS last_arrival
FROM raw_reviews
WHERE review_title IS NOT NULL AND review_text IS NOT NULL
WINDOW same AS (PARTITION BY reviewer_name, review_date, review_text)
QUALIFY row_id = min(row_id) OVER same

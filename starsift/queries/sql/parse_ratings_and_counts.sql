SELECT row_id, coalesce($first_number(rating), 0) AS rating,
    coalesce($first_number(review_count), 0) AS review_count
FROM raw_reviews

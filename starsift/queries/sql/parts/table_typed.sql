SELECT * REPLACE (
    coalesce(reviewer_name, '') AS reviewer_name,
    review_count::INTEGER AS review_count,
    rating::INTEGER AS rating,
    date_trunc('second', review_date) AS review_date,
    date_trunc('second', date_of_experience) AS date_of_experience
)
FROM $value

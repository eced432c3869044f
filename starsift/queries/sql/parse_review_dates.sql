SELECT row_id, $timestamp(review_date) AS review_date, $timestamp(experienced) AS date_of_experience
FROM (SELECT *, coalesce(date_of_experience, review_date) AS experienced FROM raw_reviews)

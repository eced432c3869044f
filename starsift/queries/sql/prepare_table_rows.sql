SELECT * EXCLUDE (absent_columns) REPLACE (
        coalesce(reviewer_name, '') AS reviewer_name,
        coalesce(review_title, '') AS review_title,
        coalesce(review_text, '') AS review_text,
        $integer(review_count) AS review_count,
        $integer(rating) AS rating,
        $integer(sentiment_label) AS sentiment_label,
        $decimal(polarity_score) AS polarity_score,
        date_trunc('second', $timestamp(review_date)) AS review_date,
        date_trunc('second', $timestamp(date_of_experience)) AS date_of_experience
    ),
    id IS NOT NULL
        AND (review_count IS NULL OR $integer(review_count) IS NOT NULL)
        AND (rating IS NULL OR $integer(rating) IS NOT NULL)
        AND (sentiment_label IS NULL OR $integer(sentiment_label) IS NOT NULL)
        AND (polarity_score IS NULL OR $decimal(polarity_score) IS NOT NULL) AS is_valid
FROM processed_reviews

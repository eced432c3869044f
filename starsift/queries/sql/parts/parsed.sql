-- The complete ones among raw records, with their fields cleaned and parsed, and their id.
SELECT *, review_title || ' ' || review_text AS full_review,
    sha256(concat_ws('|',
        coalesce(reviewer_name, 'nan'),
        coalesce(rating::VARCHAR, ''),
        coalesce(strftime(review_date, '%Y-%m-%d'), 'NaT'),
        left(review_title, 50)
    )) AS id
FROM (
    SELECT * REPLACE (
        $cleaned(review_title) AS review_title,
        $cleaned(review_text) AS review_text,
        $timestamp(review_date) AS review_date,
        if('date_of_experience' IN absent_columns, NULL, $timestamp(experienced)) AS date_of_experience,
        if('rating' IN absent_columns, NULL, coalesce($first_number(rating), 0)) AS rating,
        if('review_count' IN absent_columns, NULL, coalesce($first_number(review_count), 0)) AS review_count
    )
    FROM (SELECT *, coalesce(date_of_experience, review_date) AS experienced FROM $value)
    WHERE review_title IS NOT NULL AND review_text IS NOT NULL
)

SELECT id,
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action,
    if(is_new, NULL, differing) AS changed_columns, versions, last_file
FROM (
    SELECT new.id, old.id IS NULL AS is_new, concat_ws(',',
        if(new.reviewer_name IS DISTINCT FROM old.reviewer_name, 'reviewer_name', NULL),
        if(new.country IS DISTINCT FROM old.country, 'country', NULL),
        if(new.review_count IS DISTINCT FROM old.review_count, 'review_count', NULL),
        if(new.review_date IS DISTINCT FROM old.review_date, 'review_date', NULL),
        if(new.rating IS DISTINCT FROM old.rating, 'rating', NULL),
        if(new.review_title IS DISTINCT FROM old.review_title, 'review_title', NULL),
        if(new.review_text IS DISTINCT FROM old.review_text, 'review_text', NULL),
        if(new.date_of_experience IS DISTINCT FROM old.date_of_experience, 'date_of_experience', NULL),
        if(new.full_review IS DISTINCT FROM old.full_review, 'full_review', NULL),
        if(new.polarity_score IS DISTINCT FROM old.polarity_score, 'polarity_score', NULL),
        if(new.sentiment_label IS DISTINCT FROM old.sentiment_label, 'sentiment_label', NULL),
        if(new.sentiment_text IS DISTINCT FROM old.sentiment_text, 'sentiment_text', NULL)
    ) AS differing
    FROM $load_processed_files AS new LEFT JOIN stored_reviews AS old ON new.id = old.id
)
JOIN (
    SELECT id, count(*) AS versions, max(file_name) AS last_file FROM $table_rows WHERE file_is_valid GROUP BY id
) USING (id)

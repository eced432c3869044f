WITH cells AS (
    SELECT file_name, line_no, absent_columns,
        unnest(range(13)) AS place,
        unnest([
            'id', 'reviewer_name', 'country', 'review_count', 'review_date', 'rating', 'review_title', 'review_text',
            'date_of_experience', 'full_review', 'polarity_score', 'sentiment_label', 'sentiment_text'
        ]) AS name,
        unnest([
            id, reviewer_name, country, review_count, review_date, rating, review_title, review_text,
            date_of_experience, full_review, polarity_score, sentiment_label, sentiment_text
        ]) AS cell
    FROM processed_reviews
),
written AS (FROM cells QUALIFY NOT bool_and(name IN absent_columns) OVER (PARTITION BY file_name, name))
SELECT file_name, line_no,
    string_agg('"' || replace(coalesce(cell, ''), '"', '""') || '"', ',' ORDER BY place) AS csv_line
FROM written
GROUP BY file_name, line_no
UNION ALL
SELECT file_name, 0, string_agg('"' || name || '"', ',' ORDER BY place)
FROM (SELECT DISTINCT file_name, place, name FROM written)
GROUP BY file_name

WITH cells AS (
    SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1)::INTEGER AS column_no
    FROM $accepted_records
),
extras AS (
    SELECT *, fields[column_no] AS field
    FROM cells
    WHERE column_name NOT IN ('id', 'full_review', 'polarity_score', 'sentiment_label', 'sentiment_text')
        AND NOT (column_no = list_position(header, column_name) AND column_name IN (
            'Reviewer Name', 'Profile Link', if('Country' IN header, 'Country', 'country'), 'Review Count',
            'Review Date', 'Rating', 'Review Title', 'Review Text', 'Date of Experience'
        ))
)
SELECT file_name, record_no, id, column_no, column_name, $unless_missing(field) AS field_value
FROM $transform_review_files JOIN extras USING (file_name, record_no)

SELECT file_name, record_no,
    cells[list_position(header, 'Reviewer Name')] AS reviewer_name,
    cells[list_position(header, 'Profile Link')] AS profile_link,
    cells[coalesce(list_position(header, 'Country'), list_position(header, 'country'))] AS country,
    cells[list_position(header, 'Review Count')] AS review_count,
    cells[list_position(header, 'Review Date')] AS review_date,
    cells[list_position(header, 'Rating')] AS rating,
    cells[list_position(header, 'Review Title')] AS review_title,
    cells[list_position(header, 'Review Text')] AS review_text,
    cells[list_position(header, 'Date of Experience')] AS date_of_experience
FROM (
    SELECT *, [$unless_missing(field) FOR field IN fields] AS cells
    FROM $accepted_records
    WHERE len(fields) <= len(header)
)

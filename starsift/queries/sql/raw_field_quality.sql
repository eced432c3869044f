WITH cells AS (
    SELECT file_name,
        unnest(['country', 'rating', 'review_count', 'review_date', 'date_of_experience']) AS field_name,
        unnest([country, rating, review_count, review_date, date_of_experience]) AS cell,
        unnest([
            country_name IS NOT NULL, $first_number(rating) IS NOT NULL, $first_number(review_count) IS NOT NULL,
            $timestamp(review_date) IS NOT NULL, $timestamp(date_of_experience) IS NOT NULL
        ]) AS is_read
    FROM raw_reviews LEFT JOIN country_codes ON $code(country) = country_code
)
SELECT file_name, field_name, count(*) FILTER (cell IS NULL) AS missing,
    count(cell) FILTER (NOT is_read) AS unreadable, count(*) FILTER (is_read) AS readable,
    first(cell ORDER BY times DESC, cell) FILTER (NOT is_read AND cell IS NOT NULL) AS top_unreadable
FROM (SELECT *, count(*) OVER (PARTITION BY file_name, field_name, cell) AS times FROM cells)
GROUP BY file_name, field_name

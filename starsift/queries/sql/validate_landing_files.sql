WITH records AS $csv_records,
headers AS (
    SELECT file_name, fields AS header,
        [name FOR name IN ['Reviewer Name', 'Review Date', 'Review Title', 'Review Text'] IF name NOT IN fields] AS lacking,
        [name FOR name IN ['Country', 'country'] IF name IN fields][1] AS source
    FROM records
    WHERE record_no = 0
),
counts AS (
    SELECT file_name, count(*) - 1 AS total, count(*) FILTER (len(fields) <= len(header)) - 1 AS fitting
    FROM records JOIN headers USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
    CASE
        WHEN file_name NOT LIKE '%.csv' THEN 'ignored'
        WHEN header IS NULL THEN 'empty'
        WHEN len(lacking) > 0 THEN 'missing_columns'
        ELSE 'accepted'
    END AS status,
    if(status = 'missing_columns', array_to_string(lacking, ','), NULL) AS missing_columns,
    if(status = 'accepted', source, NULL) AS country_source,
    if(status = 'accepted', concat_ws(',',
        if(source IS NULL, 'country', NULL),
        if('Review Count' IN header, NULL, 'review_count'),
        if('Rating' IN header, NULL, 'rating'),
        if('Date of Experience' IN header, NULL, 'date_of_experience')
    ), NULL) AS absent_columns,
    if(status = 'accepted', fitting, NULL) AS records_read,
    if(status = 'accepted', total - fitting, NULL) AS records_skipped
FROM landing_files LEFT JOIN headers USING (file_name) LEFT JOIN counts USING (file_name)

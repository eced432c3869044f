SELECT file_name, record_no,
    CASE
        WHEN fields IS NULL THEN 'unclosed_quote'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        ELSE 'too_few_fields'
    END AS problem,
    len(header)::INTEGER AS header_fields, len(fields)::INTEGER AS record_fields,
    problem != 'too_few_fields' AS skipped
FROM $accepted_records
WHERE len(fields) IS DISTINCT FROM len(header)

SELECT *, if(loaded, (records + 499) // 500, 0) AS batches,
    (sum(if(loaded, records, 0)) OVER ())::BIGINT AS total_records, bool_and(loaded) OVER () AS run_complete
FROM (
    SELECT file_name, count(*) AS records, count(*) FILTER (NOT is_valid) AS invalid_rows,
        min(line_no) FILTER (NOT is_valid) AS first_invalid_line, invalid_rows = 0 AS loaded
    FROM $prepare_table_rows
    GROUP BY file_name
)

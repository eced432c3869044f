SELECT file_name, arrived_at, length(hex(file_bytes)) // 2 AS size_bytes
FROM landing_files
WHERE file_name LIKE '%.csv' AND 'processed_' || file_name[:-5] NOT IN (
    SELECT file_name[:-21] FROM $read_run_markers WHERE regexp_matches(file_name, '_[0-9]{8}_[0-9]{6}\.csv$')
)

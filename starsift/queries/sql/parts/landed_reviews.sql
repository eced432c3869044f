WITH landed AS (
    SELECT *, record_no AS row_id, false AS special
    FROM $scan_landing_files
    JOIN (SELECT file_name, string_split(absent_columns, ',') AS absent_columns FROM $validate_landing_files)
        USING (file_name)
)
FROM $transformed(landed)

WITH loaded AS (FROM $table_rows WHERE file_is_valid)
FROM $upserted(loaded)

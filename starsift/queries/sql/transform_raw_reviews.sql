WITH raw AS $raw_records
SELECT * EXCLUDE (absent_columns) FROM $transformed(raw)

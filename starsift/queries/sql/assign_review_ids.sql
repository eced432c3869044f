WITH raw AS $raw_records
SELECT row_id, id FROM $parsed(raw)

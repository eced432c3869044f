WITH raw AS $raw_records
SELECT row_id, review_title, review_text, full_review FROM $parsed(raw)

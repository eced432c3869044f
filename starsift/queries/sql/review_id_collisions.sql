WITH raw AS $raw_records
SELECT id, count(*) AS row_count, count(DISTINCT review_text) AS distinct_texts,
    count(DISTINCT file_name) AS file_count, count(DISTINCT profile_link) AS distinct_profiles,
    min(row_id) AS first_row_id
FROM $parsed(raw)
GROUP BY id
HAVING distinct_texts > 1

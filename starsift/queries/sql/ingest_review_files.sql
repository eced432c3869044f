WITH fitting AS (
    SELECT *, row_id AS line_no
    FROM $landed_reviews SEMI JOIN $extract_pending_files USING (file_name)
    QUALIFY max(greatest(rating, review_count, 0)) OVER (PARTITION BY file_name) <= 2147483647
),
loaded AS $table_typed(fitting)
FROM $upserted(loaded)

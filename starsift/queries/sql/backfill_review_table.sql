WITH latest AS (
    FROM $transform_raw_reviews
    WHERE greatest(rating, review_count) <= 2147483647
    QUALIFY file_name = max(file_name) OVER (PARTITION BY id)
)
SELECT * EXCLUDE (file_name, row_id) FROM $table_typed(latest)

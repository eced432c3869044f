SELECT * EXCLUDE (absent_columns) RENAME (row_id AS record_no) FROM $landed_reviews

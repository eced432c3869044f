SELECT *, []::VARCHAR[] AS absent_columns, false AS special FROM raw_reviews

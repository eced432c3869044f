SELECT file_name, line_no, full_review, $decimal(rating) AS rating,
    $decimal(polarity_score) AS polarity_score, $decimal(sentiment_label) AS sentiment_label
FROM processed_reviews SEMI JOIN $read_run_markers USING (file_name)

FROM (
    SELECT id, unnest([
        if(rating NOT BETWEEN 0 AND 5, 'rating_range', NULL),
        if(polarity_score BETWEEN -1 AND 1, NULL, 'polarity_range'),
        if(abs(polarity_score) < 0.05, 'neutral_row', NULL),
        if(NOT isnan(polarity_score) AND abs(polarity_score) >= 0.05
            AND sentiment_label IS DISTINCT FROM (polarity_score > 0)::INTEGER, 'label_mismatch', NULL),
        if(sentiment_label = 1 AND sentiment_text = 'Positive' OR sentiment_label = 0 AND sentiment_text = 'Negative',
            NULL, 'label_text'),
        if(full_review = concat(review_title, ' ', review_text), NULL, 'full_review_mismatch'),
        if(country != 'Do not mention' AND country NOT IN (SELECT country_name FROM country_codes),
            'unknown_country', NULL)
    ]) AS rule
    FROM stored_reviews
)
WHERE rule IS NOT NULL

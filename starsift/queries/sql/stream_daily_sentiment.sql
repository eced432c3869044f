SELECT $timestamp(review_date)::DATE AS review_day,
    count(*) FILTER (polarity_score >= 0.05) AS positives,
    count(*) FILTER (polarity_score <= -0.05) AS negatives,
    count(*) FILTER (abs(polarity_score) < 0.05) AS neutrals
FROM raw_reviews JOIN $polarity_rules USING (row_id)
WHERE review_title IS NOT NULL AND review_text IS NOT NULL AND review_day IS NOT NULL
GROUP BY review_day

SELECT country, count(*) AS reviews,
    count(*) FILTER (sentiment_label = 1) AS positives, count(*) FILTER (sentiment_label = 0) AS negatives,
    positives / reviews AS positive_share, avg(polarity_score) AS mean_polarity,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM $backfill_review_table
GROUP BY country

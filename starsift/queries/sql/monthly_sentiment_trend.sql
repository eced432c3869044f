WITH months AS (
    SELECT coalesce(country, 'Do not mention') AS country, date_trunc('month', review_date) AS month,
        count(*) AS reviews, count(*) FILTER (sentiment_label = 1) AS positives
    FROM stored_reviews
    WHERE review_date IS NOT NULL AND sentiment_label IN (0, 1)
    GROUP BY ALL
)
SELECT now.country, strftime(now.month, '%Y-%m') AS review_month, now.reviews, now.positives,
    now.positives / now.reviews AS positive_share,
    max(past.positives / past.reviews) FILTER (date_diff('month', past.month, now.month) = 1) AS previous_share,
    sum(past.positives) / sum(past.reviews) AS share_3_months
FROM months AS now
JOIN months AS past ON now.country = past.country AND date_diff('month', past.month, now.month) BETWEEN 0 AND 2
GROUP BY now.country, now.month, now.reviews, now.positives

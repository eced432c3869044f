SELECT rating_group, polarity_band, count(*) AS reviews,
    reviews / sum(count(*)) OVER (PARTITION BY rating_group) AS share_of_rating,
    count(*) FILTER (polarity_band = 'positive' AND rating >= 4 OR polarity_band = 'negative' AND rating <= 2) AS kept
FROM (
    SELECT rating,
        CASE WHEN rating IS NULL THEN 'missing' WHEN rating BETWEEN 0 AND 5 THEN rating::VARCHAR ELSE 'other' END
            AS rating_group,
        CASE
            WHEN polarity_score IS NULL OR isnan(polarity_score) THEN 'missing'
            WHEN polarity_score > 0.1 THEN 'positive'
            WHEN polarity_score < -0.1 THEN 'negative'
            ELSE 'weak'
        END AS polarity_band
    FROM stored_reviews
)
GROUP BY rating_group, polarity_band

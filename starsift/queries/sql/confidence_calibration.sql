SELECT prediction, least(floor(confidence / 5) * 5, 95)::INTEGER AS band, count(*) AS reviews,
    count(*) FILTER (prediction = (rating >= 4)::INTEGER) AS correct,
    100 * correct / reviews AS accuracy_percent, avg(confidence) AS mean_confidence
FROM (SELECT *, 100 * greatest(probability, 1 - probability) AS confidence FROM $score_stored_reviews)
JOIN stored_reviews USING (id)
WHERE rating IN (1, 2, 4, 5)
GROUP BY prediction, band

SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS requests,
    count(*) FILTER (sentiment = 'POSITIVE') AS positives, count(*) FILTER (sentiment = 'NEGATIVE') AS negatives,
    count(*) FILTER (sentiment IS NULL) AS unscored, avg(confidence) AS mean_confidence
FROM $answers
GROUP BY hour_start

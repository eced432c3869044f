SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS records, count(DISTINCT file_name) AS files,
    count(*) FILTER (review_title IS NULL OR review_text IS NULL) AS incomplete,
    count(*) FILTER (reviewed_at IS NULL) AS undated,
    count(*) FILTER (reviewed_at < arrived_at - INTERVAL 168 HOUR) AS late
FROM (SELECT *, $timestamp(review_date) AS reviewed_at FROM raw_reviews)
GROUP BY hour_start

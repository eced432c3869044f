WITH raw AS $raw_records
SELECT reviewer_name, count(*) AS records, count(DISTINCT id) AS reviews, count(DISTINCT profile_link) AS profiles,
    min(review_date) AS first_review, max(review_date) AS last_review,
    last(review_count ORDER BY review_date NULLS FIRST, row_id) AS claimed_count,
    avg(rating) FILTER (copy = 1 AND rating BETWEEN 1 AND 5) AS mean_rating
FROM (SELECT *, row_number() OVER (PARTITION BY reviewer_name, id) AS copy FROM $parsed(raw))
WHERE reviewer_name IS NOT NULL
GROUP BY reviewer_name

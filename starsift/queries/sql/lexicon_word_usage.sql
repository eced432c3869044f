WITH texts AS $review_texts,
uses AS (
    SELECT token AS entry, id, rating, count(*) AS times
    FROM $lexicon_tokens(texts) JOIN stored_reviews ON doc = id
    GROUP BY ALL
)
SELECT entry, score, coalesce(sum(times), 0)::BIGINT AS occurrences, count(id) AS reviews,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM polarity_lexicon LEFT JOIN uses USING (entry)
WHERE kind = 'word'
GROUP BY entry, score

WITH texts AS $curated_texts
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, doc_count, total_count,
    1 + ln((1 + (SELECT count(*) FROM texts)) / (1 + doc_count)) AS idf
FROM (
    SELECT term, count(*) AS doc_count, sum(occurrences)::BIGINT AS total_count
    FROM $terms(texts)
    GROUP BY term
    HAVING doc_count >= 3
    ORDER BY total_count DESC, term
    LIMIT 10000
)

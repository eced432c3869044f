WITH texts AS $curated_texts,
counts AS (
    SELECT target, term, count(*) AS own_docs,
        (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS other_docs,
        (own_docs + 1) / (other_docs + 1) AS ratio
    FROM $terms(texts) JOIN texts USING (doc)
    GROUP BY target, term
)
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY ratio DESC, own_docs DESC, term))::INTEGER AS term_rank,
    term, own_docs, other_docs, ratio
FROM counts
WHERE own_docs >= 3
QUALIFY term_rank <= 100

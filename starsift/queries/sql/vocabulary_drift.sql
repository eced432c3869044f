WITH texts AS $request_texts,
uses AS (
    SELECT doc, sent_at::DATE AS sent_day, term, coalesce(occurrences, 0) AS times,
        coalesce(term IN (SELECT term FROM model_terms SEMI JOIN $latest_model USING (model_id)), false) AS known
    FROM texts LEFT JOIN (FROM $terms(texts) WHERE words = 1) USING (doc)
)
SELECT sent_day, count(DISTINCT doc) AS requests, sum(times)::BIGINT AS words,
    sum(if(known, 0, times))::BIGINT AS unknown_words, unknown_words / nullif(words, 0) AS unknown_share,
    requests - count(DISTINCT doc) FILTER (known) AS blind_requests,
    first(term ORDER BY that_day DESC, term) FILTER (NOT known) AS top_unknown_word
FROM (SELECT *, sum(times) OVER (PARTITION BY sent_day, term) AS that_day FROM uses)
GROUP BY sent_day

WITH curated AS $curated_texts
SELECT doc AS id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc)) AS weight
FROM (SELECT *, (1 + ln(occurrences)) * idf AS raw FROM $terms(curated) JOIN $fit_vocabulary USING (term))

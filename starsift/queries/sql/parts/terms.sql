-- The terms of a relation (doc, text), with their length and count.
WITH kept AS (
    SELECT doc, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM (
        SELECT doc, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
        FROM (SELECT doc, regexp_extract_all($lowered(text), '[\pL\pN_]{2,}') AS runs FROM $value)
    )
    ANTI JOIN stop_words USING (word)
    WINDOW w AS (PARTITION BY doc ORDER BY place)
)
SELECT doc, term, words, count(*) AS occurrences
FROM (
    SELECT doc, unnest([1, 2, 3]) AS words,
        unnest([word, word || ' ' || second, word || ' ' || second || ' ' || third]) AS term
    FROM kept
)
WHERE term IS NOT NULL
GROUP BY ALL

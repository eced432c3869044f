-- The polarity of a relation (doc, text, special); `special` switches the phrase rules on.
WITH tokens AS (
    SELECT doc, token, kind, score, special,
        row_number() OVER (PARTITION BY doc ORDER BY place) AS place,
        regexp_matches(written, '[A-Z]') AND NOT regexp_matches(written, '[a-z]') AS capitals,
        if(kind = 'negation', score, 1) AS factor,
        if(kind = 'booster', score, 0) AS boost
    FROM $lexicon_tokens($value)
    JOIN $value USING (doc)
    LEFT JOIN polarity_lexicon ON token = entry
),
neighbours AS (
    SELECT *,
        capitals AND bool_or(NOT capitals) OVER whole AS stressed,
        min(place) FILTER (token = 'but') OVER whole AS first_but,
        [lag(token, 1, '') OVER w, lag(token, 2, '') OVER w, lag(token, 3, '') OVER w] AS before,
        [lag(factor, 1, 1) OVER w, lag(factor, 2, 1) OVER w, lag(factor, 3, 1) OVER w] AS factors,
        [lag(boost, 1, 0) OVER w, lag(boost, 2, 0) OVER w, lag(boost, 3, 0) OVER w] AS boosts,
        token || ' ' || lead(token) OVER w AS pair,
        token || ' ' || lead(token) OVER w || ' ' || lead(token, 2) OVER w AS triple
    FROM tokens
    WINDOW whole AS (PARTITION BY doc), w AS (PARTITION BY doc ORDER BY place)
),
idioms AS (
    SELECT doc, place, arg_min(score, entry) AS idiom_score
    FROM (
        SELECT doc, unnest([place, place + 1]) AS place, pair AS entry FROM neighbours WHERE special
        UNION ALL
        SELECT doc, unnest([place, place + 1, place + 2]), triple FROM neighbours WHERE special
    )
    JOIN polarity_lexicon USING (entry)
    WHERE kind = 'idiom'
    GROUP BY ALL
),
words AS (
    SELECT doc,
        special AND before[1] IN ('so', 'this') AS after_so,
        score + if(stressed, sign(score) * 0.733, 0) AS v0,
        v0 * factors[1] + if(v0 < 0, -1, 1) * boosts[1] AS v1,
        v1 * if(after_so AND before[2] = 'never', 1.5, factors[2])
            + if(v1 < 0, -1, 1) * boosts[2] * 0.95 AS v2,
        v2 * if(after_so AND before[3] = 'never', 1.25, factors[3])
            + if(v2 < 0, -1, 1) * boosts[3] * 0.9 AS v3,
        coalesce(idiom_score, v3)
            * if(special AND before[1] = 'least' AND before[2] NOT IN ('at', 'very'), -0.74, 1)
            * if(special AND pair = 'kind of', 0, 1)
            * CASE WHEN place < first_but THEN 0.5 WHEN place > first_but THEN 1.5 ELSE 1 END AS value
    FROM neighbours LEFT JOIN idioms USING (doc, place)
    WHERE kind = 'word'
),
sums AS (
    SELECT doc,
        round(coalesce(valence, 0), 9) AS s,
        length(text) - length(replace(text, '?', '')) AS questions,
        s + sign(s) * (
            0.292 * least(4, length(text) - length(replace(text, '!', '')))
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
        ) AS strength
    FROM $value LEFT JOIN (SELECT doc, sum(value) AS valence FROM words GROUP BY doc) USING (doc)
)
SELECT doc, round(strength / sqrt(strength * strength + 15), 4) AS polarity_score,
    CASE WHEN polarity_score >= 0.05 THEN 1 WHEN polarity_score <= -0.05 THEN 0 ELSE -1 END AS sentiment_label,
    CASE sentiment_label WHEN 1 THEN 'Positive' WHEN 0 THEN 'Negative' END AS sentiment_text
FROM sums

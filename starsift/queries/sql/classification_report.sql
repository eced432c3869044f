WITH pairs AS (SELECT target, prediction FROM $curate_training_set JOIN $score_stored_reviews USING (id)),
classes AS (
    SELECT class, count(*) FILTER (target = class) AS support,
        count(*) FILTER (target = class AND prediction = class) AS hits,
        coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM pairs)
    GROUP BY class
)
SELECT class::VARCHAR AS report_row, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL
SELECT unnest(['accuracy', 'macro avg', 'weighted avg']),
    unnest([NULL, avg(p), weighted_avg(p, support)]),
    unnest([NULL, avg(r), weighted_avg(r, support)]),
    unnest([sum(hits) / sum(support), avg(f), weighted_avg(f, support)]),
    sum(support)::BIGINT
FROM classes
HAVING count(*) > 0

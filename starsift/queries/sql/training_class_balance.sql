SELECT target, class_rows, kept_rows / (count(*) OVER () * class_rows) AS class_weight,
    total_rows, kept_rows, total_rows - kept_rows AS dropped_rows
FROM (
    SELECT target, count(*) AS class_rows, (sum(count(*)) OVER ())::BIGINT AS kept_rows,
        (SELECT count(*) FROM stored_reviews) AS total_rows
    FROM $curate_training_set
    GROUP BY target
)

SELECT marker_id, count(*) AS files_listed, count(records) AS files_found,
    coalesce(sum(records), 0)::BIGINT AS records_found, total_records,
    CASE
        WHEN files_found < files_listed THEN 'files_missing'
        WHEN total_records IS NULL THEN 'no_total'
        WHEN total_records != records_found THEN 'total_differs'
        ELSE 'ok'
    END AS status
FROM (SELECT DISTINCT marker_id, total_records, file_name FROM $read_run_markers WHERE readable)
LEFT JOIN (SELECT file_name, count(*) AS records FROM processed_reviews GROUP BY ALL) USING (file_name)
GROUP BY marker_id, total_records

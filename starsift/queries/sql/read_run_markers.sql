SELECT marker_id, coalesce(place, 0)::INTEGER AS file_no, place IS NOT NULL AS readable, path,
    string_split(path, '/')[-1] AS file_name, processed_at, total_records
FROM run_markers
LEFT JOIN (SELECT *, unnest(files) AS path, generate_subscripts(files, 1) AS place FROM $markers) USING (marker_id)

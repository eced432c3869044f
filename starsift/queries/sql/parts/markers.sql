-- The readable markers.
SELECT marker_id, (note -> 'files')::VARCHAR[] AS files,
    CASE WHEN regexp_full_match(note ->> 'processed_at',
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
        THEN TRY_CAST(note ->> 'processed_at' AS TIMESTAMP) END AS processed_at,
    CASE WHEN json_type(note, '$.total_records') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(note ->> 'total_records' AS BIGINT) END AS total_records
FROM (SELECT marker_id, TRY_CAST(marker_json AS JSON) AS note FROM run_markers)
WHERE list_distinct(json_type(note, '$.files[*]')) = ['VARCHAR']

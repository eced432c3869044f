-- The records of the exports, the header as number 0; `fields` is null if a quote stays open.
WITH texts AS (
    SELECT file_name,
        array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '') AS text
    FROM landing_files
    WHERE file_name LIKE '%.csv'
),
cells AS (
    SELECT file_name, unnest(found) AS cell, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_name,
            regexp_extract_all(text || chr(13) || chr(10), '("([^"]|"")*"?)?[^,\n]*(,|\n|$)') AS found
        FROM texts
    )
),
grouped AS (
    SELECT file_name, line, list(regexp_replace(cell, '(,|\r?\n)$', '') ORDER BY place) AS cells,
        bool_or(regexp_full_match(cell, '"([^"]|"")*')) AS unclosed
    FROM (
        SELECT *, count(*) FILTER (cell[-1] = chr(10)) OVER (
            PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
        FROM cells
    )
    GROUP BY file_name, line
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line) - 1 AS record_no,
    CASE WHEN NOT unclosed THEN [
        replace(regexp_extract(cell, '^"(([^"]|"")*)"', 1), '""', '"')
            || regexp_replace(cell, '^"([^"]|"")*"', '')
        FOR cell IN cells
    ] END AS fields
FROM grouped
WHERE cells != ['']

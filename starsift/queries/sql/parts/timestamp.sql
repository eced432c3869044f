CASE
    WHEN TRY_CAST(regexp_extract($value, '[0-9]{4}') AS INTEGER) NOT BETWEEN 1678 AND 2261 THEN NULL
    WHEN regexp_full_match($value, ' *[A-Za-z]+ [0-9]{1,2}, [0-9]{4} *')
        THEN try_strptime(trim($value), '%B %-d, %Y')
    WHEN regexp_full_match($value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}'
            || '([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'
            || '(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?)? *')
        THEN TRY_CAST(regexp_replace(trim($value), '(Z|[+-]..:..)$', '') AS TIMESTAMP)
            - coalesce(TRY_CAST(regexp_extract($value, '\+(..:..) *$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
            + coalesce(TRY_CAST(regexp_extract($value, '-(..:..) *$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
END

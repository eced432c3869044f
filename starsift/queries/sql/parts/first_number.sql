TRY_CAST(nullif(regexp_extract($value, '[0-9]+'), '') AS BIGINT)

CASE WHEN regexp_full_match($value, ' *[+-]?[0-9]+ *') THEN TRY_CAST($value AS INTEGER) END

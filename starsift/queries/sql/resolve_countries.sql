SELECT row_id, coalesce(country_name, 'Do not mention') AS country, country_name IS NOT NULL AS is_known
FROM raw_reviews LEFT JOIN country_codes ON $code(country) = country_code

SELECT raw_code, count(*) AS records, count(DISTINCT country) AS spellings, count(DISTINCT file_name) AS files,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM (SELECT *, $code(country) AS raw_code FROM raw_reviews) ANTI JOIN country_codes ON raw_code = country_code
WHERE raw_code NOT IN ('', 'NAN', 'NONE')
GROUP BY raw_code

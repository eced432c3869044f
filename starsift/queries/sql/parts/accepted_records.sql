WITH records AS $csv_records
SELECT records.*, headers.fields AS header
FROM records JOIN records AS headers USING (file_name)
WHERE records.record_no > 0 AND headers.record_no = 0
    AND list_has_all(headers.fields, ['Reviewer Name', 'Review Date', 'Review Title', 'Review Text'])

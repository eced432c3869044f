WITH valid AS (FROM $table_rows WHERE is_valid)
FROM $upserted(valid)

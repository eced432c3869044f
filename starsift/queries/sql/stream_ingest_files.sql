FROM $ingest_review_files

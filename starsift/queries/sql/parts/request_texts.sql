SELECT DISTINCT request_id AS doc, request_text AS text, sent_at FROM score_requests

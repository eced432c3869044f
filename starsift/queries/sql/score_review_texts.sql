SELECT request_id, sentiment, round(confidence, 2) AS confidence FROM $answers

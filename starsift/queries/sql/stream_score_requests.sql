SELECT * REPLACE (round(confidence, 2) AS confidence) FROM $answers

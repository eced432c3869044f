SELECT id AS doc, full_review AS text, target FROM $curate_training_set

SELECT * EXCLUDE (arrived_at, doc, date_form) FROM decoded_messages

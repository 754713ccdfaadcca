SELECT * EXCLUDE (sent_status, reason) FROM ${typed_records} WHERE reason IS NULL

SELECT response_id, position, batch, property_id, external_id, sent_status AS status, reason
FROM ${typed_records}
WHERE reason IS NOT NULL

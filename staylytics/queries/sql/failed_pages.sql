SELECT
    response_id, batch, endpoint, property_id, page, reservation_id, reason,
    if(reason = 'refused' AND json_type(body, '$.message') = 'VARCHAR', body ->> '$.message', NULL) AS message
FROM ${opened_responses}
WHERE reason IS NOT NULL

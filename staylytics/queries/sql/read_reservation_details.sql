SELECT
    batch, property_id, reservation_id, response_id,
    try_cast(regexp_extract(COLUMNS('total')::JSON ->> '$', '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2))
FROM ${last_details}

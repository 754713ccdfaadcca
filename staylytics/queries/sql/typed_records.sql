-- Every booking record in typed columns, with the reason if it cannot be stored.
WITH totals AS (
    SELECT
        * EXCLUDE (total, grand_total),
        if(total IN ('false', '0', '0.0', '""', '[]', '{}'), NULL, total::JSON ->> '$') AS total,
        if(grand_total IN ('false', '0', '0.0', '""', '[]', '{}'), NULL, grand_total::JSON ->> '$') AS grand_total,
        json_extract(record, '$.assigned[0].roomID')::VARCHAR AS assigned
    FROM ${patched_records}
), texts AS (
    SELECT
        response_id, position, batch, property_id, external_id,
        if(json_type(record, 'status') = 'VARCHAR', record ->> 'status', NULL) AS sent_status,
        coalesce(truthy['roomID'], if(assigned IN ('false', '0', '""'), NULL, assigned::JSON ->> '$')) AS room_key,
        lower(coalesce(truthy['sourceName'], truthy['source'], 'direct')) AS source,
        lower(coalesce(truthy['status'], '')) AS status,
        coalesce(truthy['startDate'], truthy['checkIn'], truthy['checkin'], truthy['arrivalDate'], truthy['start_date'])
            AS arrival,
        coalesce(truthy['endDate'], truthy['checkOut'], truthy['checkout'], truthy['departureDate'], truthy['end_date'])
            AS departure,
        coalesce(truthy['guestName'], concat(record ->> 'firstName', ' ', record ->> 'lastName')) AS guest_name,
        coalesce(grand_total, truthy['totalRevenue'], truthy['roomRevenue'], total, '0') AS gross_amount,
        coalesce(grand_total, total, truthy['balance'], '0') AS net_amount,
        if(json_exists(record, '$.commissions.total'), record ->> '$.commissions.total', '0') AS ota_commission,
        if(json_exists(record, 'cleaningFee'), record ->> 'cleaningFee', '0') AS cleaning_fee_charged,
        record ->> 'currency' AS currency,
        coalesce(truthy['dateCreated'], truthy['bookedAt']) AS booked_at,
        coalesce(truthy['dateModified'], truthy['modifiedAt']) AS modified_at
    FROM totals
)
SELECT
    response_id, position, batch, property_id, external_id, room_key, source, status,
    try_cast(regexp_extract(arrival, '^\d{4}-\d\d-\d\d$') AS DATE) AS check_in,
    try_cast(regexp_extract(departure, '^\d{4}-\d\d-\d\d$') AS DATE) AS check_out,
    guest_name,
    try_cast(regexp_extract(COLUMNS('_amount|_commission|_charged'), '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2)),
    currency,
    try_cast(regexp_replace(COLUMNS('_at$'), '([T ][\d:.]+)$', '\1Z') AS TIMESTAMPTZ),
    sent_status,
    CASE
        WHEN external_id IS NULL THEN 'missing_id'
        WHEN arrival IS NULL OR departure IS NULL THEN 'missing_date'
        WHEN check_in IS NULL OR check_out IS NULL THEN 'bad_date'
    END AS reason
FROM texts

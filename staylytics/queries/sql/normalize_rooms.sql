SELECT
    response_id, position, batch, property_id,
    coalesce(truthy['roomID'], truthy['roomTypeID']) AS external_room_id,
    coalesce(truthy['roomName'], truthy['roomTypeName'], 'Unit') AS name,
    try_cast(regexp_extract(coalesce(truthy['maxGuests'], record ->> 'maxOccupancy'), '^\d+$') AS INT) AS max_occupancy,
    external_room_id IS NULL AS rejected
FROM ${sent_records}
WHERE endpoint = 'rooms'

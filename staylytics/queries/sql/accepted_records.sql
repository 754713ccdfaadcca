-- The records that a sync applies, each with the unit it names.
SELECT records.*, units.id AS unit_id
FROM ${sync_window} AS records
SEMI JOIN ${managed} USING (property_id)
LEFT JOIN ${merged_units} AS units ON external_room_id = room_key AND coalesce(known_from <= batch, true)

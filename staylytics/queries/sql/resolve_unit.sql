SELECT response_id, position, external_id, room_key, unit_id FROM ${accepted_records}

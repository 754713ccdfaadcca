SELECT response_id, position, external_id, status FROM ${rejected_reservations} WHERE reason = 'missing_date'

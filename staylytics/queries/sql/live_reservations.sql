SELECT id AS reservation_id, property_id, unit_id, source, status, check_in, check_out, nights, net_amount
FROM ${live_stays}

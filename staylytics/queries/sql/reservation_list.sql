SELECT
    id AS reservation_id,
    property_id,
    row_number() OVER (PARTITION BY property_id ORDER BY check_in DESC, id) AS position,
    check_in, check_out, source, status, guest_name, net_amount, ota_commission,
    (check_out - check_in)::INT AS nights
FROM reservations
WHERE property_id IS NOT NULL AND check_in BETWEEN '2024-12-14' AND '2025-05-14'

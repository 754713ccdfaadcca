SELECT
    id AS reservation_id,
    check_in + unnest(range(nights))::INT AS night,
    property_id,
    unit_id,
    source,
    net_amount::DOUBLE / nights AS room_revenue_for_night,
    ota_commission::DOUBLE / nights AS ota_fee_for_night
FROM ${live_stays}
WHERE nights > 0

SELECT
    property_id,
    month,
    count(DISTINCT reservation_id) AS bookings,
    count(*) AS room_nights_sold,
    coalesce(max(capacity.available_room_nights), 0) AS available_room_nights,
    round(fsum(room_revenue_for_night), 10) AS room_revenue,
    round(fsum(ota_fee_for_night), 10) AS ota_fees,
    room_revenue / room_nights_sold AS adr,
    room_nights_sold / max(capacity.available_room_nights) AS occupancy_rate,
    room_revenue / max(capacity.available_room_nights) AS revpar
FROM (SELECT *, date_trunc('month', night)::DATE AS month FROM ${unit_nights})
LEFT JOIN ${available_room_nights} AS capacity USING (property_id, month)
GROUP BY property_id, month

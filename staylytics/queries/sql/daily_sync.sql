SELECT
    property_id,
    month,
    count(DISTINCT id) AS bookings,
    count(*) AS room_nights_sold,
    coalesce(max(units * days), 0) AS available_room_nights,
    fsum(revenue) AS room_revenue,
    fsum(fee) AS ota_fees,
    room_revenue / room_nights_sold AS adr,
    room_nights_sold / max(units * days) AS occupancy_rate,
    room_revenue / max(units * days) AS revpar
FROM ${merged_nights}
LEFT JOIN (SELECT property_id, count(*) AS units FROM ${merged_units} WHERE active GROUP BY ALL) USING (property_id)
LEFT JOIN ${capacity_days} USING (month)
GROUP BY property_id, month

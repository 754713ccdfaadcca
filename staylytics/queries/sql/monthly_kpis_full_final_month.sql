SELECT kpis.* REPLACE (
    coalesce(full_month_room_nights, 0) AS available_room_nights,
    room_nights_sold / full_month_room_nights AS occupancy_rate,
    room_revenue / full_month_room_nights AS revpar
)
FROM ${monthly_kpis} AS kpis
LEFT JOIN ${available_room_nights} USING (property_id, month)

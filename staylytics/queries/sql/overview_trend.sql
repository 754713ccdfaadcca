SELECT
    property_id, month, room_revenue, occupancy_rate, adr, revpar, bookings,
    month = max(month) OVER (PARTITION BY property_id) AS is_latest
FROM ${monthly_kpis}
WHERE property_id IS NOT NULL AND month >= '2024-03-01'

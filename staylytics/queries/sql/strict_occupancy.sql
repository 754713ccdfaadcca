WITH blocks AS (
    SELECT property_id, date_trunc('month', night)::DATE AS month, count(*) AS blocked
    FROM unit_availability
    JOIN rental_units ON id = unit_id
    WHERE active AND NOT is_available
    GROUP BY ALL
)
SELECT
    property_id,
    month,
    full_month_room_nights AS capacity_nights,
    coalesce(blocked, 0) AS blocked_nights,
    coalesce(room_nights_sold, 0) AS room_nights_sold,
    coalesce(room_nights_sold, 0) / nullif(capacity_nights - blocked_nights, 0) AS occupancy_rate,
    coalesce(room_revenue, 0) / nullif(capacity_nights - blocked_nights, 0) AS revpar
FROM ${available_room_nights}
LEFT JOIN blocks USING (property_id, month)
LEFT JOIN ${monthly_kpis} USING (property_id, month)

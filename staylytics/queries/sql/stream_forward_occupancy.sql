SELECT
    property_id,
    night,
    count(*) AS stays,
    coalesce(fsum(room_revenue_for_night), 0) AS revenue,
    100 * stays / units AS occupancy_pct
FROM ${unit_nights}
JOIN ${managed} USING (property_id)
WHERE night BETWEEN '2025-03-14' AND '2025-05-13'
GROUP BY property_id, night, units

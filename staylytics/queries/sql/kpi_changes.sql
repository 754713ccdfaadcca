-- The three values of each measure side by side, with the unrounded changes.
SELECT
    property_id,
    metric,
    max(value) FILTER (period = 'this') AS this_value,
    max(value) FILTER (period = 'prev') AS prev_value,
    max(value) FILTER (period = 'yoy') AS yoy_value,
    ((this_value - prev_value) / nullif(prev_value, 0) * 100)::DECIMAL(30, 7) AS mom,
    ((this_value - yoy_value) / nullif(yoy_value, 0) * 100)::DECIMAL(30, 7) AS yoy
FROM (
    SELECT
        property_id,
        period,
        unnest(['room_revenue', 'occupancy_rate', 'adr', 'revpar', 'bookings']) AS metric,
        unnest([room_revenue, occupancy_rate, adr, revpar, bookings]) AS value
    FROM ${month_kpis}
)
GROUP BY property_id, metric

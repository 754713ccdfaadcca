SELECT
    calendar.property_id,
    night,
    (night - DATE '2025-03-14')::INT AS days_out,
    count(id) AS stays,
    greatest(count(id), 1) AS booked,
    units,
    100 * booked / units AS occupancy_pct,
    100 * count(id) / units AS true_occupancy_pct
FROM (SELECT property_id, units, DATE '2025-03-14' + unnest(range(61))::INT AS night FROM ${managed}) AS calendar
LEFT JOIN ${live_stays} AS live ON live.property_id = calendar.property_id AND check_in <= night AND check_out > night
GROUP BY calendar.property_id, night, units

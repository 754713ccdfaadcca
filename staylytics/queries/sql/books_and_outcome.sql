-- What the occupancy forecast starts from and is measured against.
SELECT
    calendar.property_id,
    night,
    count(id) FILTER (booked_at IS NULL OR booked_at < TIMESTAMPTZ '2025-02-01 00:00:00+00') AS on_books,
    count(id) AS actual_stays
FROM (SELECT property_id, DATE '2025-02-01' + unnest(range(30))::INT AS night FROM ${managed}) AS calendar
LEFT JOIN ${live_stays} AS live ON live.property_id = calendar.property_id AND check_in <= night AND check_out > night
GROUP BY ALL

SELECT
    source,
    row_number() OVER (ORDER BY count(*) DESC, source)::INT AS position,
    count(*) AS bookings,
    coalesce(avg(net_amount), 0)::DECIMAL(30, 8)::DECIMAL(22, 2) AS avg_value,
    avg(check_out - check_in)::DECIMAL(30, 8)::DECIMAL(12, 2) AS avg_nights,
    (100 * count(*) FILTER (status = 'cancelled') / count(*))::DECIMAL(30, 8)::DECIMAL(22, 1) AS cancel_pct
FROM (SELECT * REPLACE (coalesce(source, 'direct') AS source) FROM reservations)
WHERE check_in BETWEEN '2024-09-14' AND '2025-09-14'
GROUP BY source

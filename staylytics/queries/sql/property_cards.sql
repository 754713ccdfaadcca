SELECT
    property_id,
    name AS property_name,
    total_units,
    coalesce(sum(net_amount) FILTER (check_in BETWEEN '2025-03-01' AND '2025-03-14'), 0)::DECIMAL(22, 2) AS revenue_mtd,
    count(*) FILTER (check_in BETWEEN '2025-03-01' AND '2025-03-14') AS bookings_mtd,
    coalesce(sum(net_amount) FILTER (check_in BETWEEN '2025-03-15' AND '2025-04-13'), 0)::DECIMAL(22, 2)
        AS revenue_next_30,
    count(*) FILTER (check_in BETWEEN '2025-03-15' AND '2025-04-13') AS bookings_next_30
FROM ${managed}
LEFT JOIN ${live_stays} USING (property_id)
GROUP BY ALL

SELECT
    property_id,
    month,
    row_number() OVER (PARTITION BY property_id ORDER BY month)::INT AS position,
    strftime(month, '%b %y') AS month_label,
    room_revenue::DECIMAL(30, 8)::DECIMAL(22, 2) AS room_revenue,
    (occupancy_rate * 100)::DECIMAL(30, 8)::DECIMAL(22, 1) AS occupancy_pct,
    adr::DECIMAL(30, 8)::DECIMAL(22, 2) AS adr
FROM ${monthly_kpis}
WHERE property_id IS NOT NULL AND month BETWEEN '2024-02-01' AND '2025-02-01'

-- The three periods of each produced report as text, with money in cents and in whole units.
SELECT
    property_id,
    period,
    name,
    location,
    CASE currency WHEN 'GBP' THEN '£' WHEN 'USD' THEN '$' WHEN 'EUR' THEN '€' ELSE '' END AS symbol,
    [room_revenue, adr, revpar, net_profit_owner]::DECIMAL(30, 8)[] AS amounts,
    [symbol || format('{:,.2f}', round(amount, 2)::DOUBLE) FOR amount IN amounts] AS cents,
    [symbol || format('{:,}', round(amount)::BIGINT) FOR amount IN amounts] AS units,
    if(occupancy_rate <= 1, occupancy_rate * 100, occupancy_rate)::DECIMAL(30, 8)::DECIMAL(22, 1) || '%' AS occupancy,
    (occupancy_rate * 100)::DECIMAL(30, 8)::DECIMAL(22, 1) || '%' AS true_occupancy,
    bookings::VARCHAR AS bookings,
    nullif(alos, 0)::DOUBLE::VARCHAR AS alos,
    CASE period WHEN 'prev' THEN mom WHEN 'yoy' THEN yoy END AS change,
    if(change < 0, '-', '+') || abs(change)::DECIMAL(22, 1) || '%' AS revenue_change
FROM ${comparison_pack}
JOIN ${managed} USING (property_id)
JOIN ${kpi_changes} USING (property_id)
SEMI JOIN ${report_candidates} USING (property_id)
WHERE metric = 'room_revenue'

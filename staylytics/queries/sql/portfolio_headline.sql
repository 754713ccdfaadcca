WITH scoped AS (
    SELECT 'all' AS scope, check_in, source, net_amount FROM ${live_stays}
    UNION ALL SELECT 'all', NULL, NULL, NULL
    UNION ALL SELECT property_id, check_in, source,
        net_amount FROM ${managed} LEFT JOIN ${live_stays} USING (property_id)
)
SELECT
    scope,
    coalesce(sum(net_amount) FILTER (check_in BETWEEN '2025-03-01' AND '2025-03-14'), 0)::DECIMAL(22, 2) AS revenue_mtd,
    count(*) FILTER (check_in BETWEEN '2025-03-01' AND '2025-03-14') AS bookings_mtd,
    (revenue_mtd::DOUBLE / 14 * 31)::DECIMAL(30, 6)::DECIMAL(22, 2) AS pace_forecast,
    (0.15 * coalesce(sum(net_amount) FILTER (
        check_in BETWEEN '2025-03-01' AND '2025-03-14'
        AND lower(source) IN ('booking.com', 'expedia', 'airbnb', 'airbnb (api)', 'agoda')
    ), 0))::DECIMAL(22, 2) AS ota_leakage,
    coalesce(sum(net_amount) FILTER (check_in BETWEEN '2025-03-15' AND '2025-06-12'), 0)::DECIMAL(22, 2)
        AS booked_next_90
FROM scoped
GROUP BY scope

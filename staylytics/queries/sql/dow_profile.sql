SELECT
    dayofweek(check_in)::INT AS weekday,
    dayname(check_in) AS day_name,
    count(*) AS bookings,
    coalesce(avg(net_amount::DOUBLE / nullif(nights, 0)), 0)::DECIMAL(30, 8)::DECIMAL(22, 2) AS avg_rate
FROM ${live_stays}
WHERE check_in BETWEEN '2024-09-14' AND '2025-03-14'
GROUP BY ALL

SELECT
    property_id,
    date_trunc('month', check_in)::DATE AS month,
    count(*) AS stays,
    avg(nights)::DECIMAL(30, 8)::DECIMAL(12, 2) AS alos
FROM ${live_stays}
GROUP BY ALL

SELECT
    CASE WHEN lead < 0 THEN 0 WHEN lead <= 7 THEN 1 WHEN lead <= 30 THEN 2 WHEN lead <= 90 THEN 3 ELSE 4 END AS bucket,
    ['Same day', '1-7 days', '8-30 days', '31-90 days', '90+ days'][bucket + 1] AS lead_time,
    count(*) AS bookings,
    coalesce(avg(net_amount), 0)::DECIMAL(30, 8)::DECIMAL(22, 2) AS avg_value
FROM ${recent_leads}
GROUP BY bucket

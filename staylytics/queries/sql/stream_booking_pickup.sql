SELECT
    property_id,
    period_start,
    count(*) AS bookings,
    sum(greatest(nights, 0))::BIGINT AS room_nights,
    coalesce(sum(net_amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, timezone('UTC', booked_at)::DATE - unnest(range(7))::INT AS period_start FROM ${live_stays})
WHERE property_id IS NOT NULL AND booked_at IS NOT NULL
GROUP BY ALL

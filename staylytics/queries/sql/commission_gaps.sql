SELECT
    property_id,
    date_trunc('month', check_in)::DATE AS month,
    channel,
    count(*) AS bookings,
    count(*) FILTER (net_amount > 0 AND coalesce(ota_commission, 0) = 0) AS without_commission,
    sum(coalesce(ota_commission, 0))::DECIMAL(22, 2) AS recorded_fees,
    sum(coalesce(net_amount, 0) * rate)::DECIMAL(22, 2) AS expected_fees,
    (expected_fees - recorded_fees)::DECIMAL(22, 2) AS gap
FROM ${live_stays}
JOIN ${source_rates} USING (source)
GROUP BY property_id, month, channel

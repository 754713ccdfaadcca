SELECT id AS reservation_id, source, coalesce(rate, 0)::DECIMAL(3, 2) AS fee_rate
FROM reservations
LEFT JOIN ${source_rates} USING (source)

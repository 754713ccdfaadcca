SELECT
    property_id,
    month,
    bookings,
    (bookings * coalesce(cleaning_fee_per_turnover, 0))::DECIMAL(22, 2) AS cleaning,
    (bookings * coalesce(linen_fee_per_turnover, 0))::DECIMAL(22, 2) AS linen
FROM ${monthly_kpis}
JOIN rental_properties ON id = property_id

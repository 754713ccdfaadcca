SELECT
    property_id,
    month,
    category,
    sum(amount)::DECIMAL(22, 2) AS amount,
    count(*) AS entries,
    day(month) = 1 AND coalesce(property_id IN (SELECT id FROM rental_properties), false) AS reaches_pnl
FROM expenses
GROUP BY property_id, month, category

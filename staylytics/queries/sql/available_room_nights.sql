SELECT
    property_id,
    month,
    count(*) AS active_units,
    sum(days)::BIGINT AS available_room_nights,
    sum(day(last_day(month)))::BIGINT AS full_month_room_nights
FROM rental_units
JOIN ${capacity_days} ON active AND property_id IS NOT NULL
GROUP BY ALL

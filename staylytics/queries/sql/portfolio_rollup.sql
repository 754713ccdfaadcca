WITH placed AS (SELECT kpis.*, currency,
    location FROM ${monthly_kpis} AS kpis JOIN rental_properties ON id = property_id)
SELECT
    month,
    level,
    currency,
    location,
    count(*) AS property_count,
    sum(room_nights_sold)::BIGINT AS room_nights_sold,
    sum(available_room_nights)::BIGINT AS available_room_nights,
    coalesce(sum(room_revenue), 0) AS room_revenue,
    coalesce(sum(room_revenue), 0) / sum(room_nights_sold) AS adr,
    sum(room_nights_sold) / nullif(sum(available_room_nights), 0) AS occupancy_rate,
    coalesce(sum(room_revenue), 0) / nullif(sum(available_room_nights), 0) AS revpar
FROM (
    SELECT *, 'location' AS level FROM placed
    UNION ALL SELECT * REPLACE (NULL AS location), 'currency' FROM placed
    UNION ALL SELECT * REPLACE (NULL AS location, NULL AS currency), 'portfolio' FROM placed
)
GROUP BY month, level, currency, location

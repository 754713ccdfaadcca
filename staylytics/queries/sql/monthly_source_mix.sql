SELECT
    property_id,
    date_trunc('month', night)::DATE AS month,
    coalesce(source, 'direct') AS source,
    fsum(room_revenue_for_night) AS revenue,
    count(*) AS nights
FROM ${unit_nights}
GROUP BY ALL

WITH cells AS (
    SELECT month, property_id, name AS property_name, room_revenue
    FROM ${monthly_kpis}
    JOIN rental_properties ON id = property_id
    WHERE month BETWEEN '2024-02-01' AND '2025-03-01'
)
SELECT month, property_id, property_name, coalesce(room_revenue, 0) AS revenue
FROM (
    SELECT *, unnest((SELECT list(DISTINCT month) FROM cells)) AS month
    FROM (SELECT DISTINCT property_id, property_name FROM cells)
)
LEFT JOIN cells USING (month, property_id, property_name)

WITH reported AS (
    SELECT id, property_id, month, try_cast(kpis_snapshot AS JSON) ->> '$.kpis.room_revenue' AS figure
    FROM monthly_reports
)
SELECT
    property_id,
    month,
    coalesce(room_revenue, 0)::DECIMAL(30, 8)::DECIMAL(22, 2) AS current_revenue,
    try_cast(regexp_extract(figure, '^-?\d+(\.\d+)?$') AS DECIMAL(22, 2)) AS reported_revenue,
    (current_revenue - reported_revenue)::DECIMAL(22, 2) AS difference,
    CASE
        WHEN id IS NULL THEN 'missing'
        WHEN reported_revenue IS NULL THEN 'no_snapshot'
        WHEN difference = 0 THEN 'same'
        ELSE 'restated'
    END AS state
FROM ${monthly_kpis}
FULL JOIN reported USING (property_id, month)
WHERE month < '2025-03-01' AND (id IS NOT NULL OR room_revenue <> 0)
    AND property_id IN (SELECT property_id FROM ${managed})

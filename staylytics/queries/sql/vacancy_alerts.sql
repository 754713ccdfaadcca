-- Properties that are too empty, with sales counted over seven dates and over eight.
SELECT
    dates,
    property_id,
    sold,
    7 * units::BIGINT AS available,
    available - sold AS unsold,
    100 * unsold / available AS unsold_pct,
    if(unsold_pct > 60, 'red', 'amber') AS level
FROM (
    SELECT dates, property_id, units, count(*) FILTER (night - DATE '2025-03-14' BETWEEN 0 AND dates - 1) AS sold
    FROM (SELECT property_id, units, unnest([7, 8]) AS dates FROM ${managed})
    LEFT JOIN ${unit_nights} USING (property_id)
    GROUP BY ALL
)
WHERE available > 0 AND unsold_pct > 40

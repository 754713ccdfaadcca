WITH taken AS (
    SELECT unit_id, night, lead(night) OVER (PARTITION BY unit_id ORDER BY night) AS next_night
    FROM (SELECT DISTINCT unit_id, night FROM ${unit_nights})
)
SELECT
    taken.unit_id,
    taken.night + 1 AS gap_start,
    property_id,
    (next_night - taken.night - 1)::INT AS gap_nights,
    (gap_nights - count(blocks.night))::INT AS sellable_nights
FROM taken
JOIN rental_units ON id = taken.unit_id AND active
LEFT JOIN unit_availability AS blocks
    ON blocks.unit_id = taken.unit_id AND NOT is_available AND blocks.night > taken.night AND blocks.night < next_night
WHERE next_night > taken.night + 1
GROUP BY taken.unit_id, taken.night, next_night, property_id

-- Active properties, with the unit count that pricing and alerts go by.
SELECT id AS property_id, * EXCLUDE (id), coalesce(nullif(total_units, 0), 1) AS units
FROM rental_properties
WHERE active

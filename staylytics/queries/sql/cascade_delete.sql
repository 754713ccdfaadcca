WITH with_properties AS (
    SELECT 'rental_properties' AS table_name, id AS row_key FROM rental_properties WHERE NOT active
    UNION SELECT 'rental_units', id FROM rental_units WHERE NOT active
    UNION
    SELECT table_name, row_key
    FROM ${table_links}
    WHERE column_name = 'property_id' AND target IN (SELECT id FROM rental_properties WHERE NOT active)
), with_units AS (
    SELECT table_name, row_key
    FROM ${table_links}
    WHERE column_name = 'unit_id' AND target IN (SELECT row_key FROM with_properties WHERE table_name = 'rental_units')
    EXCEPT SELECT * FROM with_properties
)
SELECT *, 'deleted' AS action FROM with_properties
UNION ALL SELECT *, if(table_name = 'reservations', 'unit_cleared', 'deleted') FROM with_units

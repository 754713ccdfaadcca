-- Every reference that a stored row holds, with the table it points to.
SELECT
    'rental_units' AS table_name,
    id AS row_key,
    'property_id' AS column_name,
    property_id AS target FROM rental_units
UNION ALL SELECT 'reservations', id, 'property_id', property_id FROM reservations
UNION ALL SELECT 'reservations', id, 'unit_id', unit_id FROM reservations
UNION ALL SELECT 'expenses', id, 'property_id', property_id FROM expenses
UNION ALL SELECT 'monthly_reports', id, 'property_id', property_id FROM monthly_reports
UNION ALL SELECT 'owner_access', user_id, 'property_id', property_id FROM owner_access
UNION ALL SELECT 'owner_access', user_id, 'user_id', user_id FROM owner_access
UNION ALL SELECT 'unit_availability', unit_id || '/' || night, 'unit_id', unit_id FROM unit_availability

-- States the foreign-key and category rules, for tables whose keys and required columns are sound.
SELECT table_name, row_key, column_name, 'foreign_key' AS rule, target AS bad_value
FROM ${table_links}
ANTI JOIN (
    SELECT 'property_id' AS column_name, id AS target FROM rental_properties
    UNION ALL SELECT 'unit_id', id FROM rental_units
    UNION ALL SELECT 'user_id', id FROM portal_users
) USING (column_name, target)
WHERE target IS NOT NULL
UNION ALL
SELECT 'expenses', id, 'category', 'category', category
FROM expenses
WHERE category NOT IN ('cleaning', 'linen', 'maintenance', 'utilities', 'other')

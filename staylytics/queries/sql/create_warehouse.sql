-- Column names are taken from the rows, so this states the profile only of tables that have any.
WITH stored AS (
    SELECT 'rental_properties' AS table_name, to_json(t) AS stored_row FROM rental_properties AS t
    UNION ALL SELECT 'rental_units', to_json(t) FROM rental_units AS t
    UNION ALL SELECT 'reservations', to_json(t) FROM (SELECT *, check_out - check_in AS nights FROM reservations) AS t
    UNION ALL SELECT 'expenses', to_json(t) FROM expenses AS t
    UNION ALL SELECT 'unit_availability', to_json(t) FROM unit_availability AS t
    UNION ALL SELECT 'monthly_reports', to_json(t) FROM monthly_reports AS t
    UNION ALL SELECT 'sync_runs', to_json(t) FROM sync_runs AS t
    UNION ALL SELECT 'owner_access', to_json(t) FROM owner_access AS t
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM (SELECT table_name, unnest(json_keys(stored_row)) AS column_name, unnest(stored_row ->> '$.*') AS cell FROM stored)
GROUP BY ALL

WITH versions AS (
    SELECT
        *,
        coalesce(
            (SELECT max(finished_at) - INTERVAL 1 HOUR FROM sync_runs WHERE status = 'success'),
            TIMESTAMPTZ '2025-03-07 00:00:00+00'
        ) AS modified_from
    FROM ${booking_versions}
)
SELECT
    external_id,
    if(count(id) = 0, 'insert', 'update') AS action,
    count(batch) AS records,
    first(property_id ORDER BY arrival) AS property_id,
    last(status ORDER BY arrival) AS status,
    last(check_in ORDER BY arrival) AS check_in,
    last(check_out ORDER BY arrival) AS check_out,
    last(net_amount ORDER BY arrival) AS net_amount,
    last(modified_at ORDER BY arrival) AS modified_at,
    modified_from
FROM versions
WHERE batch IS NULL OR modified_at >= modified_from
GROUP BY external_id, modified_from
HAVING records > 0

WITH changes AS (
    SELECT *
    FROM ${booking_versions}
    SEMI JOIN ${accepted_records} USING (external_id)
    QUALIFY (status, check_in, check_out, net_amount)
        IS DISTINCT FROM lag((status, check_in, check_out, net_amount)) OVER (PARTITION BY external_id ORDER BY arrival)
)
SELECT
    external_id,
    row_number() OVER booking::INT AS version,
    status, check_in, check_out, net_amount,
    batch AS from_batch,
    lead(batch) OVER booking AS to_batch,
    lead(arrival) OVER booking IS NULL AS is_current
FROM changes
WINDOW booking AS (PARTITION BY external_id ORDER BY arrival)

WITH latest AS (SELECT * FROM ${booking_versions} QUALIFY arrival = max(arrival) OVER (PARTITION BY external_id))
SELECT
    external_id,
    coalesce(earliest.id, left(sha256('reservation/' || external_id), 32)::UUID::VARCHAR) AS id,
    earliest.property_id,
    external_room_id,
    earliest.source,
    latest.status,
    latest.check_in,
    latest.check_out,
    (latest.check_out - latest.check_in)::INT AS nights,
    earliest.guest_name,
    latest.gross_amount,
    latest.net_amount,
    latest.ota_commission,
    earliest.cleaning_fee_charged,
    earliest.currency,
    earliest.booked_at,
    latest.modified_at,
    CASE WHEN earliest.id IS NULL THEN 'insert' WHEN latest.id IS NULL THEN 'update' ELSE 'keep' END AS action
FROM ${booking_versions} AS earliest
JOIN latest USING (external_id)
LEFT JOIN ${merged_units} AS units ON units.id = earliest.unit_id
WHERE earliest.arrival = 1

-- The sold nights of the reservations after the merge.
SELECT
    id,
    property_id,
    coalesce(source, 'direct') AS source,
    date_trunc('month', check_in + unnest(range(nights))::INT)::DATE AS month,
    net_amount::DOUBLE / nights AS revenue,
    ota_commission::DOUBLE / nights AS fee
FROM ${upsert_reservations}
WHERE status IN ('confirmed', 'checked_out') AND nights > 0

WITH nights AS (
    SELECT
        stays.property_id,
        date_trunc('month', check_in) AS arrival_month,
        date_trunc('month', night) AS night_month,
        room_revenue_for_night AS amount
    FROM ${unit_nights}
    JOIN ${live_stays} AS stays ON id = reservation_id
), movements AS (
    SELECT property_id, date_trunc('month', check_in) AS month, 'arrival' AS kind, net_amount::DOUBLE AS amount
    FROM ${live_stays}
    UNION ALL SELECT property_id, date_trunc('month', check_in), 'nightless', net_amount
    FROM ${live_stays} WHERE nights <= 0
    UNION ALL SELECT property_id, arrival_month, 'out', amount FROM nights WHERE night_month > arrival_month
    UNION ALL SELECT property_id, night_month, 'in', amount FROM nights WHERE night_month > arrival_month
    UNION ALL SELECT property_id, night_month, 'stay', amount FROM nights
), sums AS (
    SELECT
        property_id,
        month::DATE AS month,
        fsum(amount) FILTER (kind = 'arrival') AS arrival_revenue,
        fsum(amount) FILTER (kind = 'nightless') AS nightless_revenue,
        fsum(amount) FILTER (kind = 'out') AS carried_out,
        fsum(amount) FILTER (kind = 'in') AS carried_in,
        fsum(amount) FILTER (kind = 'stay') AS stay_revenue
    FROM movements
    GROUP BY ALL
)
SELECT property_id, month, coalesce(COLUMNS(* EXCLUDE (property_id, month)), 0)::DECIMAL(30, 8)::DECIMAL(22, 2)
FROM sums

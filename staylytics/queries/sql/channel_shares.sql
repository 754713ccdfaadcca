-- The channel mix from 90 days ago on, once with future check-ins and once without.
SELECT
    to_date,
    source,
    row_number() OVER (PARTITION BY to_date ORDER BY revenue DESC, source)::INT AS position,
    bookings,
    revenue,
    (100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY to_date), 0))::DECIMAL(30, 8)::DECIMAL(22, 1)
        AS share_pct,
    coalesce(rate, 0)::DECIMAL(3, 2) AS fee_rate,
    (revenue * fee_rate)::DECIMAL(22, 2) AS fee_paid
FROM (
    SELECT
        to_date,
        coalesce(source, 'direct') AS source,
        count(*) AS bookings,
        coalesce(sum(net_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM (SELECT *, unnest([false, true]) AS to_date FROM ${live_stays})
    WHERE check_in >= '2024-12-14' AND NOT (to_date AND check_in > '2025-03-14')
    GROUP BY ALL
)
LEFT JOIN ${source_rates} USING (source)
QUALIFY share_pct IS NOT NULL

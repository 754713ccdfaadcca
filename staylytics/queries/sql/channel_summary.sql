SELECT
    sum(revenue)::DECIMAL(22, 2) AS total_revenue,
    sum(fee_paid)::DECIMAL(22, 2) AS total_fees,
    coalesce(sum(revenue) FILTER (lower(source) IN ('direct', 'walk-in', 'phone', 'email')), 0)::DECIMAL(22, 2)
        AS direct_revenue,
    (100 * direct_revenue::DOUBLE / total_revenue)::DECIMAL(30, 8)::DECIMAL(22, 1) AS direct_share_pct,
    greatest((0.25 * total_revenue - direct_revenue) * 0.15, 0)::DECIMAL(22, 2) AS savings_at_target
FROM ${channel_mix}
HAVING count(*) > 0

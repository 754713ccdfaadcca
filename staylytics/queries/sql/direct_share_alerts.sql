SELECT
    property_id,
    sum(net_amount)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(net_amount) FILTER (source IS NULL OR lower(source) IN ('direct', 'walk-in')), 0)::DECIMAL(22, 2)
        AS direct_revenue,
    100 * direct_revenue::DOUBLE / revenue AS direct_pct,
    'amber' AS level
FROM ${live_stays}
SEMI JOIN ${managed} USING (property_id)
WHERE check_in BETWEEN '2025-02-12' AND '2025-03-14'
GROUP BY property_id
HAVING revenue > 0 AND 20 * direct_revenue < revenue

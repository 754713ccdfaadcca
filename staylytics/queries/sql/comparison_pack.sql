SELECT
    kpis.*,
    alos,
    coalesce(gross_revenue, 0) AS gross_revenue,
    CASE WHEN mgmt_fee_pct IS NOT NULL THEN coalesce(net_profit_owner, 0) END AS net_profit_owner
FROM ${month_kpis} AS kpis
JOIN ${managed} USING (property_id)
LEFT JOIN ${alos} USING (property_id, month)
LEFT JOIN ${owner_pnl} USING (property_id, month)

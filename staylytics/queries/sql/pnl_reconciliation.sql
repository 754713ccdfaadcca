SELECT
    property_id,
    month,
    report.net_profit_owner AS report_net,
    dashboard.net_profit_owner AS dashboard_net,
    (dashboard_net - report_net)::DECIMAL(22, 2) AS gap,
    (report.ota_fees - dashboard.ota_fees)::DECIMAL(22, 2) AS fee_gap,
    (report.cleaning + report.linen - dashboard.cleaning - dashboard.linen)::DECIMAL(22, 2) AS turnover_costs,
    (report.other_expenses - dashboard.utilities - dashboard.other)::DECIMAL(22, 2) AS unlisted_expenses,
    (gap - fee_gap - turnover_costs - unlisted_expenses)::DECIMAL(22, 2) AS residual
FROM ${owner_pnl} AS report
JOIN ${recorded_pnl} AS dashboard USING (property_id, month)
WHERE report.mgmt_fee IS NOT NULL

SELECT
    property_id,
    DATE '2024-12-01' AS month,
    if(mgmt_fee_pct IS NULL, 'failed', 'produced') AS outcome,
    if(outcome = 'produced', 'review@ops.example', NULL) AS recipient,
    if(outcome = 'produced', property_id || '/2024-12', NULL) AS report_key,
    if(outcome = 'produced', coalesce(gross_revenue, 0), NULL) AS gross_revenue,
    if(outcome = 'produced', coalesce(net_profit_owner, 0), NULL) AS net_profit_owner
FROM ${managed}
LEFT JOIN (SELECT * FROM ${owner_pnl} WHERE month = '2024-12-01') USING (property_id)

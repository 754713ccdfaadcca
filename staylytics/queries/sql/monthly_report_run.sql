SELECT
    property_id,
    month,
    CASE WHEN mgmt_fee_pct IS NULL THEN 'failed' WHEN room_revenue <> 0 THEN 'produced' ELSE 'skipped' END AS outcome,
    if(outcome = 'produced', owner_email, NULL) AS recipient,
    if(outcome = 'produced', property_id || '/2025-02', NULL) AS report_key,
    if(outcome = 'produced', gross_revenue, NULL) AS gross_revenue,
    if(outcome = 'produced', net_profit_owner, NULL) AS net_profit_owner
FROM ${managed}
JOIN ${comparison_pack} USING (property_id)
WHERE period = 'this'

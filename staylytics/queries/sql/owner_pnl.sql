WITH costs AS (
    SELECT
        property_id,
        month,
        gross,
        coalesce(fees.ota_fees, 0) AS ota_fees,
        (entered.cleaning + coalesce(turnover.cleaning, 0))::DECIMAL(22, 2) AS cleaning,
        (entered.linen + coalesce(turnover.linen, 0))::DECIMAL(22, 2) AS linen,
        maintenance,
        remaining AS other_expenses,
        mgmt_fee
    FROM ${pnl_inputs} AS entered
    LEFT JOIN ${estimated_ota_fees} AS fees USING (property_id, month)
    LEFT JOIN ${turnover_costs} AS turnover USING (property_id, month)
)
SELECT
    property_id,
    month,
    gross::DECIMAL(30, 8)::DECIMAL(22, 2) AS gross_revenue,
    ota_fees, cleaning, linen, maintenance, other_expenses, mgmt_fee,
    (gross - (ota_fees + cleaning + linen + maintenance + other_expenses + mgmt_fee))::DECIMAL(30, 8)::DECIMAL(22, 2)
        AS net_profit_owner
FROM costs

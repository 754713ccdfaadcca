SELECT
    property_id,
    month,
    gross::DECIMAL(30, 8)::DECIMAL(22, 2) AS gross_revenue,
    commission::DECIMAL(30, 8)::DECIMAL(22, 2) AS ota_fees,
    cleaning, linen, maintenance, utilities, other, mgmt_fee,
    (gross - commission - (cleaning + linen + maintenance + utilities + other + mgmt_fee))
        ::DECIMAL(30, 8)::DECIMAL(22, 2) AS net_profit_owner
FROM ${pnl_inputs}

WITH layouts AS (
    SELECT
        property_id,
        month,
        'report' AS layout,
        ['Gross Revenue', 'OTA Fees', 'Cleaning Wages', 'Linen (weighted avg)', 'Maintenance', 'Other',
            'Management Fee (' || mgmt_fee_pct::DOUBLE || '%)', 'Net Profit for Owner'] AS labels,
        [gross_revenue, -ota_fees, -cleaning, -linen, -maintenance, -other_expenses, -mgmt_fee, net_profit_owner]
            AS amounts
    FROM ${owner_pnl}
    JOIN rental_properties ON id = property_id AND mgmt_fee_pct IS NOT NULL
    UNION ALL
    SELECT
        property_id,
        month,
        'dashboard',
        ['Gross Revenue', 'OTA Fees', 'Cleaning', 'Linen', 'Maintenance', 'Utilities', 'Other',
            'Management Fee (' || mgmt_fee_pct || '%)', 'Net Profit for Owner'],
        [gross_revenue, -ota_fees, -cleaning, -linen, -maintenance, -utilities, -other, -mgmt_fee, net_profit_owner]
    FROM ${recorded_pnl}
    JOIN rental_properties ON id = property_id AND mgmt_fee_pct IS NOT NULL
)
SELECT
    property_id,
    month,
    layout,
    row_number() OVER (PARTITION BY property_id, month, layout ORDER BY place)::INT AS line_no,
    label,
    amount
FROM (SELECT *, unnest(range(len(labels))) AS place, unnest(labels) AS label, unnest(amounts) AS amount FROM layouts)
WHERE NOT (layout = 'report' AND label = 'Other' AND amount = 0)

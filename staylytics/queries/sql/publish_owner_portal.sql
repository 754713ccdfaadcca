WITH idle_lines AS (
    SELECT
        property_id,
        unnest(range(1, 10)) AS line_no,
        unnest(['Gross Revenue', 'OTA Fees', 'Cleaning', 'Linen', 'Maintenance', 'Utilities', 'Other',
            'Management Fee (' || mgmt_fee_pct || '%)', 'Net Profit for Owner']) AS label
    FROM ${managed}
    WHERE mgmt_fee_pct IS NOT NULL
),
lines AS (
    SELECT
        property_id, 'overview' AS tab, row_number() OVER (PARTITION BY property_id ORDER BY month) AS position,
        month AS line_date, NULL::VARCHAR AS label, room_revenue::DECIMAL(30, 8)::DECIMAL(22, 2) AS amount
    FROM ${overview_trend}
    UNION ALL
    SELECT
        property_id, 'reservations', row_number() OVER (PARTITION BY property_id ORDER BY check_in DESC, id),
        check_in, id, net_amount
    FROM reservations
    WHERE check_in BETWEEN '2024-07-01' AND '2025-06-30'
    UNION ALL
    SELECT property_id, 'pnl', line_no, DATE '2025-01-01', idle_lines.label, coalesce(amount, 0)
    FROM idle_lines
    LEFT JOIN (FROM ${pnl_statement} WHERE layout = 'dashboard' AND month = '2025-01-01') USING (property_id, line_no)
    UNION ALL
    SELECT property_id, 'reports', position, month, if(available, pdf_url, NULL), NULL FROM ${report_history}
)
SELECT * FROM lines SEMI JOIN ${user_access} USING (property_id)

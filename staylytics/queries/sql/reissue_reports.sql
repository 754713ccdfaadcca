WITH due AS (
    SELECT DISTINCT property_id, month, state FROM ${report_restatements}
    WHERE state IN ('missing', 'restated') AND day(month) = 1
),
produced AS (
    SELECT
        due.property_id,
        due.month,
        due.property_id || strftime(due.month, '/%Y-%m') AS report_key,
        owner_email AS recipient,
        gross_revenue,
        net_profit_owner,
        (100 * (now.room_revenue / nullif(prev.room_revenue, 0) - 1))::DECIMAL(30, 7)::DECIMAL(22, 1) AS mom_pct,
        (100 * (now.room_revenue / nullif(yoy.room_revenue, 0) - 1))::DECIMAL(30, 7)::DECIMAL(22, 1) AS yoy_pct,
        (
            SELECT count(*) FROM ${monthly_kpis} AS sold
            WHERE sold.property_id = due.property_id AND sold.month BETWEEN due.month - INTERVAL 12 MONTH AND due.month
        ) AS trend_months,
        NOT EXISTS (
            FROM commentary_replies AS reply
            WHERE reply.property_id = due.property_id AND reply.month = due.month
                AND error_message IS NULL AND reply_text IS NOT NULL
        ) AS is_fallback
    FROM due
    JOIN ${managed} USING (property_id)
    JOIN ${monthly_kpis} AS now USING (property_id, month)
    JOIN ${owner_pnl} USING (property_id, month)
    LEFT JOIN ${monthly_kpis} AS prev
        ON prev.property_id = due.property_id AND prev.month = due.month - INTERVAL 1 MONTH
    LEFT JOIN ${monthly_kpis} AS yoy
        ON yoy.property_id = due.property_id AND yoy.month = due.month - INTERVAL 12 MONTH
    WHERE mgmt_fee_pct IS NOT NULL AND now.room_revenue <> 0
)
SELECT
    due.*,
    CASE WHEN mgmt_fee_pct IS NULL THEN 'failed' WHEN report_key IS NULL THEN 'skipped' ELSE 'produced' END AS outcome,
    produced.* EXCLUDE (property_id, month)
FROM due
JOIN ${managed} USING (property_id)
LEFT JOIN produced USING (property_id, month)

-- Revenue, the management fee and entered costs for each month with a sale or an expense.
WITH spending AS (
    SELECT
        property_id,
        month,
        sum(amount) FILTER (category = 'cleaning') AS cleaning,
        sum(amount) FILTER (category = 'linen') AS linen,
        sum(amount) FILTER (category = 'maintenance') AS maintenance,
        sum(amount) FILTER (category = 'utilities') AS utilities,
        sum(amount) FILTER (category = 'other') AS other,
        sum(amount) FILTER (category NOT IN ('cleaning', 'linen', 'maintenance')) AS remaining
    FROM expenses
    WHERE month = date_trunc('month', month)
    GROUP BY ALL
)
SELECT
    property_id,
    month,
    coalesce(room_revenue, 0) AS gross,
    coalesce(ota_fees, 0) AS commission,
    (gross * mgmt_fee_pct / 100)::DECIMAL(30, 8)::DECIMAL(22, 2) AS mgmt_fee,
    coalesce(COLUMNS(spending.* EXCLUDE (property_id, month)), 0)::DECIMAL(22, 2)
FROM ${monthly_kpis}
FULL JOIN spending USING (property_id, month)
JOIN rental_properties ON id = property_id

WITH checked AS (
    SELECT
        entry_id,
        CASE
            WHEN NOT EXISTS (FROM ${user_access} WHERE email = user_email AND property_id = forms.property_id
                AND is_admin)
                THEN 'forbidden'
            WHEN month IS NULL THEN 'bad_month'
            WHEN coalesce(category, '') NOT IN ('cleaning', 'linen', 'maintenance', 'utilities', 'other')
                THEN 'bad_category'
            WHEN amount >= 0 THEN 'appended'
            ELSE 'bad_amount'
        END AS outcome,
        property_id,
        date_trunc('month', month)::DATE AS month,
        category,
        amount
    FROM expense_entries AS forms
), totals AS (
    SELECT 'appended' AS outcome, property_id, month, category, sum(amount)::DECIMAL(22, 2) AS category_total
    FROM (
        SELECT property_id, month, category, amount FROM expenses
        UNION ALL SELECT property_id, month, category, amount FROM checked WHERE outcome = 'appended'
    )
    GROUP BY ALL
)
SELECT * FROM checked LEFT JOIN totals USING (outcome, property_id, month, category)

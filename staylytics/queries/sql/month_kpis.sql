WITH wanted AS (
    SELECT
        property_id,
        unnest(['this', 'prev', 'yoy']) AS period,
        unnest(['2025-02-01', '2025-01-01', '2024-02-01'])::DATE AS month
    FROM ${managed}
)
SELECT * FROM wanted JOIN ${monthly_kpis} USING (property_id, month)
UNION ALL
SELECT *, 0, 0, 0, 0, 0, 0, 0, 0 FROM wanted ANTI JOIN ${monthly_kpis} USING (property_id, month)

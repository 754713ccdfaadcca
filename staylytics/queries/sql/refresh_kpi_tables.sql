SELECT table_name, month, count(*) AS row_count, sum(nights)::BIGINT AS nights, fsum(revenue) AS revenue
FROM (
    SELECT 'monthly_source_mix' AS table_name, month, nights, revenue FROM ${monthly_source_mix}
    UNION ALL SELECT 'monthly_kpis', month, room_nights_sold, room_revenue FROM ${monthly_kpis}
    UNION ALL SELECT 'unit_nights', date_trunc('month', night)::DATE, 1, room_revenue_for_night FROM ${unit_nights}
)
GROUP BY ALL

SELECT
    * EXCLUDE (mom, yoy),
    mom::DECIMAL(22, 1) AS mom_pct,
    yoy::DECIMAL(22, 1) AS yoy_pct,
    CASE
        WHEN metric IN ('revpar', 'bookings') THEN NULL
        WHEN this_value <> 0 AND prev_value <> 0 AND this_value >= prev_value - 1e-9 THEN 'pos'
        ELSE 'neg'
    END AS mom_direction,
    CASE
        WHEN metric IN ('revpar', 'bookings') THEN NULL
        WHEN this_value <> 0 AND yoy_value <> 0 AND this_value >= yoy_value - 1e-9 THEN 'pos'
        ELSE 'neg'
    END AS yoy_direction
FROM ${kpi_changes}

SELECT
    property_id,
    'unsold' AS kind,
    level,
    unsold || ' unsold nights in next 7 days (' || round(unsold_pct)::INT || '% empty)' AS message
FROM ${unsold_alerts}
UNION ALL
SELECT
    property_id,
    'direct_share',
    level,
    'Direct bookings only ' || direct_pct::DECIMAL(30, 8)::DECIMAL(22, 1) || '% of revenue — heavy OTA dependence'
FROM ${direct_share_alerts}

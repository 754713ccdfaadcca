SELECT * EXCLUDE (is_latest) REPLACE (coalesce(occupancy_rate, 0) AS occupancy_rate)
FROM ${overview_trend}
WHERE month <= '2025-03-14'
QUALIFY month = max(month) OVER (PARTITION BY property_id)

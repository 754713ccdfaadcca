SELECT * EXCLUDE (is_latest) REPLACE (coalesce(occupancy_rate, 0) AS occupancy_rate)
FROM ${overview_trend}
WHERE is_latest

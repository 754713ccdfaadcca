-- The advice for each night twice: with an empty night counted as one booking, and as none.
SELECT
    *,
    100 * booked / units AS occupancy_pct,
    CASE
        WHEN occupancy_pct >= 95 THEN 0.20
        WHEN occupancy_pct >= 85 THEN 0.12
        WHEN occupancy_pct >= 70 THEN 0.07
        WHEN occupancy_pct = 0 AND days_out <= 7 THEN -0.17
        WHEN occupancy_pct <= 15 AND days_out <= 14 THEN -0.12
        WHEN occupancy_pct <= 30 AND days_out <= 14 THEN -0.07
        ELSE 0.00
    END AS rate_change,
    CASE sign(rate_change) WHEN 1 THEN 'raise' WHEN -1 THEN 'drop' ELSE 'steady' END AS bucket,
    nullif(baseline_rate, 0) * (1 + rate_change) AS target_rate
FROM (
    SELECT
        property_id,
        night,
        days_out,
        units,
        baseline_rate,
        unnest([false, true]) AS corrected,
        unnest([booked, nights.stays]) AS booked
    FROM ${forward_occupancy} AS nights
    JOIN ${baseline_rates} USING (property_id)
    WHERE weekday = dayofweek(night)
)

SELECT
    property_id, night, booked, occupancy_pct, bucket, rate_change, baseline_rate, target_rate,
    count(DISTINCT rate_change) OVER (PARTITION BY property_id, night) > 1 AS advice_differs
FROM ${pricing_advice}
QUALIFY corrected

SELECT
    property_id, night, booked, occupancy_pct, bucket, rate_change, baseline_rate, target_rate,
    CASE rate_change
        WHEN 0.20 THEN '↑ +15–25% (very full)'
        WHEN 0.12 THEN '↑ +10–15% (filling fast)'
        WHEN 0.07 THEN '↑ +5–10%'
        WHEN -0.17 THEN '↓ −15–20% (empty close-in)'
        WHEN -0.12 THEN '↓ −10–15%'
        WHEN -0.07 THEN '↓ −5–10%'
        ELSE 'Hold'
    END AS suggestion,
    CASE
        WHEN baseline_rate = 0 THEN '—'
        ELSE '€' || round(baseline_rate::DECIMAL(30, 8))
            || if(bucket = 'steady', '', ' → €' || round(target_rate::DECIMAL(30, 8)))
    END AS rate_text
FROM ${pricing_advice}
WHERE NOT corrected

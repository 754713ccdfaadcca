SELECT
    property_id,
    weekday,
    coalesce(by_weekday.stays, 0) AS stays,
    weekday_rate,
    overall_rate,
    coalesce(weekday_rate, overall_rate, 0) AS baseline_rate
FROM (SELECT property_id, unnest(range(7))::INT AS weekday FROM ${managed})
LEFT JOIN ${baseline_rate_by_dow} AS by_weekday USING (property_id, weekday)
LEFT JOIN ${baseline_rate_overall} USING (property_id)

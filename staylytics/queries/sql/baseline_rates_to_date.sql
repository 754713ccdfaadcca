SELECT
    property_id,
    week.weekday,
    count(rate) FILTER (begun.weekday = week.weekday) AS stays,
    avg(rate) FILTER (begun.weekday = week.weekday) AS weekday_rate,
    avg(rate) AS overall_rate,
    coalesce(weekday_rate, overall_rate, 0) AS baseline_rate
FROM (SELECT property_id, unnest(range(7))::INT AS weekday FROM ${managed}) AS week
LEFT JOIN (SELECT * FROM ${recent_rates} WHERE check_in <= '2025-03-14') AS begun USING (property_id)
GROUP BY property_id, week.weekday

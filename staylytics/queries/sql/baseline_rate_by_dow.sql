SELECT property_id, weekday, count(*) AS stays, avg(rate) AS weekday_rate FROM ${recent_rates} GROUP BY ALL

SELECT property_id, count(*) AS stays, avg(rate) AS overall_rate FROM ${recent_rates} GROUP BY ALL

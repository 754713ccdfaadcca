SELECT property_id, month, source, fsum(revenue) AS revenue, count(*) AS nights FROM ${merged_nights} GROUP BY ALL

SELECT property_id, month, coalesce(sum(revenue * rate), 0)::DECIMAL(22, 2) AS ota_fees
FROM ${ranked_sources}
LEFT JOIN ${source_rates} USING (source)
GROUP BY ALL

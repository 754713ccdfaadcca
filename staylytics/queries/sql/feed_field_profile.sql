SELECT
    batch,
    field_name,
    CASE value[1]
        WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
        ELSE 'number'
    END AS json_type,
    count(*) AS records,
    count(*) / any_value(batch_size) AS share,
    min(batch) OVER (PARTITION BY field_name, json_type) AS first_batch
FROM ${record_fields}
JOIN (SELECT endpoint, batch, count(*) AS batch_size FROM ${page_records} GROUP BY ALL) USING (endpoint, batch)
WHERE endpoint = 'reservations'
GROUP BY batch, field_name, json_type

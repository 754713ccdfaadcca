-- One row per top-level key of each record, with its value as JSON text.
SELECT
    endpoint, response_id, position, batch,
    unnest(json_keys(record)) AS field_name,
    coalesce(unnest(json_extract(record, '$.*'))::VARCHAR, 'null') AS value
FROM ${page_records}

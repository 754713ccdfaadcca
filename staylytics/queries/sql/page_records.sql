-- The elements of each good page.
SELECT
    endpoint, response_id, batch, property_id, page,
    unnest(range(json_array_length(body, '$.data')::INT))::INT AS position,
    unnest(json_extract(body, '$.data[*]')) AS record
FROM ${opened_responses}
WHERE reason IS NULL AND json_type(body, '$.data') = 'ARRAY'

-- Each record with a map of its truthy values as text, and its PMS id.
SELECT
    records.*,
    truthy,
    if(endpoint = 'hotels', 'propertyID', 'reservationID') AS id_key,
    if(json_type(record, id_key) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), truthy[id_key], NULL) AS external_id
FROM ${page_records} AS records
LEFT JOIN (
    SELECT response_id, position, map(list(field_name), list(value::JSON ->> '$')) AS truthy
    FROM ${record_fields}
    WHERE value NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
    GROUP BY ALL
) USING (response_id, position)

SELECT
    response_id, position, external_id, detail_found,
    try_cast(regexp_extract(COLUMNS('^(grand_)?total$')::JSON ->> '$', '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2))
FROM ${patched_records}
WHERE lacks_total

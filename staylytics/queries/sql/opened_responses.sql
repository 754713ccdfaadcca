-- Each call once, with its body as JSON and the reason if it failed.
SELECT
    *,
    try_cast(response AS JSON) AS body,
    CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_exists(body, '$.success')
            AND coalesce(json_extract(body, '$.success')::VARCHAR, 'null')
                IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
            THEN 'refused'
    END AS reason
FROM (SELECT DISTINCT * FROM pms_responses)

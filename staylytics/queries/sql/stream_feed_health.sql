SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
    endpoint,
    count(*) AS responses,
    sum(copies - 1)::BIGINT AS repeats,
    count(reason) AS failed,
    failed / responses AS failure_rate,
    sum(CASE
        WHEN reason IS NULL AND json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')
        WHEN reason IS NULL AND json_type(body, '$.data') = 'OBJECT' THEN 1
        ELSE 0
    END)::BIGINT AS records
FROM ${opened_responses}
JOIN (SELECT response_id, count(*) AS copies FROM pms_responses GROUP BY ALL) USING (response_id)
GROUP BY hour_start, endpoint

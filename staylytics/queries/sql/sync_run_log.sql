WITH errors AS (
    SELECT batch, first(if(message <> '', message, reason) ORDER BY response_id) AS error
    FROM ${failed_pages}
    SEMI JOIN ${managed} USING (property_id)
    WHERE endpoint IN ('rooms', 'reservations')
    GROUP BY batch
)
SELECT
    batch,
    started_at,
    finished_at,
    if(error IS NULL, 'success', 'failed') AS status,
    coalesce(records, 0) AS records_upserted,
    left(error, 500) AS error_message
FROM (SELECT batch, min(fetched_at) AS started_at, max(fetched_at) AS finished_at FROM pms_responses GROUP BY batch)
LEFT JOIN (SELECT batch, count(*) AS records FROM ${accepted_records} GROUP BY batch) USING (batch)
LEFT JOIN errors USING (batch)

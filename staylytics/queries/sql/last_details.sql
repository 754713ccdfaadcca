-- The detail response that counts for each batch and booking, with its totals as JSON text.
SELECT
    batch, property_id, reservation_id, response_id,
    nullif(json_extract(body, '$.data.total')::VARCHAR, 'null') AS total,
    nullif(json_extract(body, '$.data.balanceDetailed.grandTotal')::VARCHAR, 'null') AS grand_total
FROM ${opened_responses}
WHERE endpoint = 'detail' AND reason IS NULL AND property_id IS NOT NULL AND reservation_id IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY batch, property_id, reservation_id)

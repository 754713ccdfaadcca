-- Each booking record with its two totals, as JSON text, after any backfill.
SELECT
    records.*,
    coalesce(truthy['grandTotal'], truthy['total'], truthy['totalRevenue'], truthy['roomRevenue']) IS NULL
        AS lacks_total,
    details.response_id IS NOT NULL AS detail_found,
    coalesce(if(lacks_total, details.total, NULL), json_extract(record, 'total')::VARCHAR) AS total,
    if(lacks_total AND NOT json_exists(record, 'grandTotal'), details.grand_total, json_extract(record,
        'grandTotal')::VARCHAR)
        AS grand_total
FROM ${sent_records} AS records
LEFT JOIN ${last_details} AS details
    ON details.batch = records.batch AND details.property_id = records.property_id AND reservation_id = external_id
WHERE endpoint = 'reservations'

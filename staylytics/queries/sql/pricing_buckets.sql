SELECT
    bucket,
    row_number() OVER (PARTITION BY bucket ORDER BY night, name, property_id) AS position,
    count(*) OVER (PARTITION BY bucket) AS bucket_size,
    property_id,
    name AS property_name,
    night,
    strftime(night, '%a') AS day_name,
    booked || '/' || units AS booked_text,
    rate_change
FROM ${pricing_advice}
JOIN rental_properties ON id = property_id
WHERE NOT corrected

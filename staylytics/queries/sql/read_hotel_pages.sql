WITH listed AS (
    SELECT
        external_id,
        if(json_type(record, 'propertyName') = 'VARCHAR', record ->> 'propertyName', NULL) AS listed_name
    FROM ${sent_records}
    WHERE endpoint = 'hotels' AND external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY batch DESC, response_id DESC, position DESC) = 1
)
SELECT
    external_id,
    id AS property_id,
    name AS stored_name,
    listed_name,
    CASE
        WHEN id IS NULL THEN 'unmanaged'
        WHEN listed.external_id IS NULL THEN 'unlisted'
        WHEN name = listed_name THEN 'matched'
        ELSE 'renamed'
    END AS state
FROM rental_properties
FULL JOIN listed USING (external_id)

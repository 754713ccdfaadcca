WITH latest AS (
    SELECT property_id, regexp_replace(reply_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS reply
    FROM commentary_replies
    WHERE month = '2025-02-01' AND error_message IS NULL AND reply_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY received_at DESC, reply_id DESC) = 1
), texts AS (
    SELECT
        property_id,
        reply IS NULL AS is_fallback,
        'Performance commentary for ' || name || ' was unavailable for February 2025. '
            || 'Please refer to the KPI and P&L tables above.' AS notice,
        string_split(coalesce(reply, notice), chr(10) || chr(10)) AS paragraphs
    FROM ${managed}
    LEFT JOIN latest USING (property_id)
)
SELECT
    property_id,
    unnest(range(1, len(paragraphs) + 1))::INT AS paragraph_no,
    unnest(paragraphs) AS paragraph,
    is_fallback
FROM texts

WITH callers AS (SELECT batch, property_id FROM (SELECT DISTINCT batch FROM pms_responses), ${managed}),
good AS (SELECT * FROM ${opened_responses} WHERE reason IS NULL),
pages AS (
    SELECT
        batch, property_id, page::BIGINT AS page,
        coalesce(max(json_array_length(body, '$.data')), 0) >= 100 AS is_full
    FROM good
    WHERE endpoint = 'reservations' AND page >= 1
    GROUP BY batch, property_id, page
),
needed AS (
    SELECT batch, property_id, unnest(range(1, coalesce(max(page + is_full::INT), 1) + 1)) AS page
    FROM callers LEFT JOIN pages USING (batch, property_id)
    GROUP BY batch, property_id
),
absent AS (
    SELECT *, page - row_number() OVER (PARTITION BY batch, property_id ORDER BY page) AS run
    FROM needed ANTI JOIN pages USING (batch, property_id, page)
)
SELECT
    batch, property_id, 'reservations' AS endpoint, min(page) AS first_page, max(page) AS last_page,
    NULL::VARCHAR AS reservation_id
FROM absent
GROUP BY batch, property_id, run
UNION ALL
SELECT batch, property_id, 'rooms', NULL, NULL, NULL
FROM callers ANTI JOIN (FROM good WHERE endpoint = 'rooms') USING (batch, property_id)
UNION ALL
SELECT DISTINCT batch, property_id, 'detail', NULL, NULL, external_id
FROM ${patched_records} SEMI JOIN ${managed} USING (property_id)
WHERE lacks_total AND NOT detail_found AND external_id IS NOT NULL

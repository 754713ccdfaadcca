-- Stored rows and accepted records, numbered in the order in which they apply.
SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY batch NULLS FIRST, response_id, position) AS arrival
FROM (SELECT * FROM ${counting_reservations} UNION ALL BY NAME SELECT * FROM ${accepted_records})

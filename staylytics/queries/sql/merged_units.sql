-- The units after the merge. A stored unit is its own first version, with no batch.
SELECT
    external_room_id,
    coalesce(max(id), left(sha256('unit/' || external_room_id), 32)::UUID::VARCHAR) AS id,
    first(property_id ORDER BY batch NULLS FIRST, response_id, position) AS property_id,
    last(name ORDER BY batch NULLS FIRST, response_id, position) AS name,
    last(max_occupancy ORDER BY batch NULLS FIRST, response_id, position) AS max_occupancy,
    if(count(id) = 0, true, max(active)) AS active,
    CASE WHEN count(id) = 0 THEN 'insert' WHEN count(batch) = 0 THEN 'keep' ELSE 'update' END AS action,
    if(count(id) = 0, min(batch), NULL) AS known_from
FROM (
    SELECT * FROM rental_units
    UNION ALL BY NAME
    SELECT * FROM ${normalize_rooms} SEMI JOIN ${managed} USING (property_id) WHERE NOT rejected
)
GROUP BY external_room_id

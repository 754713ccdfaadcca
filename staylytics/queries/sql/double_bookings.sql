SELECT
    a.id AS first_id,
    b.id AS second_id,
    a.unit_id,
    greatest(a.check_in, b.check_in) AS overlap_start,
    (least(a.check_out, b.check_out) - overlap_start)::INT AS overlap_nights,
    coalesce(a.check_in = b.check_in AND a.check_out = b.check_out AND a.guest_name = b.guest_name, false)
        AS likely_duplicate
FROM ${live_stays} AS a
JOIN ${live_stays} AS b ON a.unit_id = b.unit_id AND a.id < b.id
WHERE overlap_nights > 0

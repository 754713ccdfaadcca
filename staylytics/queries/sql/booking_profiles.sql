-- The measures by which properties are segmented.
SELECT
    property_id,
    avg(check_out - check_in) AS avg_nights,
    avg(check_in - timezone('UTC', booked_at)::DATE) AS avg_lead_days,
    count(*) FILTER (source IS NULL OR lower(source) IN ('direct', 'walk-in', 'phone', 'email')) / count(*)
        AS direct_share,
    count(*) FILTER (status = 'cancelled') / count(*) AS cancel_share
FROM reservations
SEMI JOIN ${managed} USING (property_id)
WHERE booked_at IS NOT NULL AND check_out > check_in
GROUP BY property_id
HAVING count(*) >= 10

-- The nightly rate of each priced stay of an active property from 90 days ago on.
SELECT property_id, check_in, dayofweek(check_in)::INT AS weekday, net_amount::DOUBLE / nights AS rate
FROM ${live_stays}
SEMI JOIN ${managed} USING (property_id)
WHERE net_amount > 0 AND nights > 0 AND check_in >= '2024-12-14'

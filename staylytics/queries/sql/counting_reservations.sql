-- Of stored reservations that share a PMS id, the one with the lowest id.
SELECT * FROM reservations QUALIFY id = min(id) OVER (PARTITION BY external_id)

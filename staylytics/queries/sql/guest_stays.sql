-- Live stays under a usable guest name.
SELECT *, trim(guest_name, ' ') AS guest, source IS NULL OR lower(source) IN ('direct', 'walk-in') AS direct
FROM ${live_stays}
WHERE length(guest) > 1

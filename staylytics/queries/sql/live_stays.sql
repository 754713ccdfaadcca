-- Reservations that earn revenue, with their length.
SELECT *, (check_out - check_in)::INT AS nights
FROM reservations
WHERE status IN ('confirmed', 'checked_out')

SELECT *, (check_out - check_in)::INT AS nights FROM reservations

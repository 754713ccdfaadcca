SELECT count(*) AS reservation_count FROM reservations

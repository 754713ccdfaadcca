SELECT * FROM ${normalize_reservations} WHERE check_in BETWEEN '2024-03-14' AND '2026-03-14'

SELECT * EXCLUDE (id, action) FROM ${upsert_reservations}

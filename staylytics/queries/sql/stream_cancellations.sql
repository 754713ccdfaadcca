SELECT
    response_id, position, batch, external_id,
    first_value(property_id) OVER booking AS property_id,
    lag(check_in) OVER booking AS check_in,
    lag(greatest(check_out - check_in, 0)::INT) OVER booking AS nights_lost,
    lag(net_amount) OVER booking AS revenue_lost
FROM ${booking_versions}
WINDOW booking AS (PARTITION BY external_id ORDER BY arrival)
QUALIFY status = 'cancelled' AND lag(status) OVER booking IN ('confirmed', 'checked_out')

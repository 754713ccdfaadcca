WITH days AS (SELECT DATE '2025-03-10' + unnest(range(6))::INT AS run_date),
landed AS (
    SELECT
        batch,
        status AS run_status,
        greatest(make_timestamp(epoch_us(finished_at))::DATE, DATE '2025-03-10') AS applied_on
    FROM ${sync_run_log}
),
accepted AS (
    SELECT * FROM ${normalize_reservations} JOIN landed USING (batch) SEMI JOIN ${managed} USING (property_id)
    WHERE abs(check_in - applied_on) <= 365
),
stays AS (
    SELECT run_date, net_amount, if(status IN ('confirmed', 'checked_out'), check_out - check_in, 0) AS nights
    FROM days
    JOIN (FROM ${counting_reservations} UNION ALL BY NAME FROM accepted) ON coalesce(applied_on <= run_date, true)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_date, external_id
        ORDER BY applied_on DESC NULLS LAST, batch DESC, response_id DESC, position DESC
    )
),
new_rooms AS (
    SELECT min(applied_on) AS applied_on
    FROM ${normalize_rooms} JOIN landed USING (batch) SEMI JOIN ${managed} USING (property_id)
    WHERE NOT rejected AND external_room_id NOT IN (SELECT external_room_id FROM rental_units)
    GROUP BY external_room_id
)
SELECT
    run_date,
    (SELECT count(*) FROM landed WHERE applied_on = run_date) AS batches,
    if(EXISTS (FROM landed WHERE applied_on = run_date AND run_status = 'failed'), 'failed', 'success') AS status,
    (SELECT count(*) FROM accepted WHERE applied_on = run_date) AS records_upserted,
    (SELECT count(*) FROM rental_units) + (SELECT count(*) FROM new_rooms WHERE applied_on <= run_date) AS unit_count,
    count(nights) AS reservation_count,
    coalesce(sum(nights) FILTER (nights > 0), 0)::BIGINT AS room_nights_sold,
    coalesce(sum(net_amount) FILTER (nights > 0), 0)::DOUBLE AS room_revenue
FROM days LEFT JOIN stays USING (run_date)
GROUP BY run_date

WITH pace AS (
    SELECT
        property_id,
        month,
        days_before,
        count(*) FILTER (booked_on < month - days_before) AS nights_on_books,
        coalesce(fsum(revenue) FILTER (booked_on < month - days_before), 0)::DECIMAL(30, 8)::DECIMAL(22, 2)
            AS revenue_on_books,
        count(*) AS total_nights
    FROM (
        SELECT
            nights.property_id,
            date_trunc('month', night)::DATE AS month,
            unnest([0, 7, 30, 90]) AS days_before,
            timezone('UTC', booked_at)::DATE AS booked_on,
            room_revenue_for_night AS revenue
        FROM ${unit_nights} AS nights
        JOIN reservations ON id = reservation_id
        WHERE nights.property_id IS NOT NULL AND booked_at IS NOT NULL
    )
    GROUP BY ALL
)
SELECT pace.*, earlier.nights_on_books AS nights_last_year
FROM pace
LEFT JOIN pace AS earlier
    ON earlier.property_id = pace.property_id
    AND earlier.days_before = pace.days_before
    AND earlier.month = pace.month - INTERVAL 12 MONTH

-- The days that the capacity calendar holds of each month.
SELECT date_trunc('month', day)::DATE AS month, count(*) AS days
FROM generate_series(DATE '2022-03-01', DATE '2025-04-01', INTERVAL 1 DAY) AS calendar (day)
GROUP BY ALL

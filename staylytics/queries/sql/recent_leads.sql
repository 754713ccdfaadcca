-- The lead time of each dated stay from a year ago on.
SELECT check_in, net_amount, check_in - timezone('UTC', booked_at)::DATE AS lead
FROM ${live_stays}
WHERE booked_at IS NOT NULL AND check_in >= '2024-03-14'

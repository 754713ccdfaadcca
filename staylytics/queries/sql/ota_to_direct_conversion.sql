WITH first_stays AS (
    SELECT * FROM ${guest_stays} QUALIFY row_number() OVER (PARTITION BY guest ORDER BY check_in, id) = 1
)
SELECT
    date_trunc('month', first_stays.check_in)::DATE AS cohort_month,
    count(DISTINCT first_stays.guest) AS guests,
    count(DISTINCT later.guest) AS returned,
    count(DISTINCT later.guest) FILTER (later.direct) AS converted,
    coalesce(sum(later.net_amount) FILTER (later.direct), 0)::DECIMAL(22, 2) AS direct_revenue
FROM first_stays
LEFT JOIN ${guest_stays} AS later ON later.guest = first_stays.guest AND later.check_in > first_stays.check_in
WHERE NOT first_stays.direct
GROUP BY ALL

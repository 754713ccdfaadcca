SELECT
    row_number() OVER (ORDER BY count(*) DESC, max(check_in) DESC, guest, source)::INT AS position,
    guest,
    source,
    count(*) AS stays,
    max(check_in) AS last_stay,
    coalesce(sum(net_amount), 0)::DECIMAL(22, 2) AS total_spent,
    (total_spent * 0.15)::DECIMAL(22, 2) AS fee_paid
FROM ${guest_stays}
WHERE NOT direct
GROUP BY guest, source
QUALIFY stays > 1 AND position <= 50

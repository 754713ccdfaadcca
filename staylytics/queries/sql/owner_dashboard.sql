SELECT
    email,
    property_id,
    is_admin,
    latest.month AS latest_month,
    room_revenue, occupancy_rate, adr, revpar,
    (SELECT count(*) FROM ${reservation_list} WHERE property_id = logins.property_id) AS listed_reservations,
    CASE WHEN mgmt_fee_pct IS NOT NULL THEN coalesce(net_profit_owner, 0) END AS net_profit_owner,
    (SELECT count(*) FROM ${report_history} WHERE property_id = logins.property_id AND available) AS reports_available
FROM ${user_access} AS logins
LEFT JOIN ${latest_kpis} AS latest USING (property_id)
LEFT JOIN (SELECT * FROM ${recorded_pnl} WHERE month = '2025-02-01') USING (property_id)

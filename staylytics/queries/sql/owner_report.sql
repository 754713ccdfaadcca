SELECT
    property_id,
    this.name || ' — February 2025' AS title,
    coalesce(this.cents[1], '—') AS room_revenue,
    coalesce(this.occupancy, '—') AS occupancy,
    coalesce(this.cents[2], '—') AS adr,
    coalesce(this.cents[3], '—') AS revpar,
    this.bookings,
    coalesce(this.alos, '—') AS alos,
    coalesce(prev.revenue_change, '—') AS revenue_mom,
    coalesce(yoy.revenue_change, '—') AS revenue_yoy,
    coalesce(this.cents[4], '—') AS net_profit_owner
FROM ${printed_figures} AS this
JOIN ${printed_figures} AS prev USING (property_id)
JOIN ${printed_figures} AS yoy USING (property_id)
WHERE this.period = 'this' AND prev.period = 'prev' AND yoy.period = 'yoy'

WITH cells AS (
    SELECT
        property_id,
        list_position(['this', 'prev', 'yoy'], period) AS place,
        unnest(range(6)) AS line_no,
        unnest(['Revenue', 'Occupancy', 'ADR', 'RevPAR', 'Bookings', 'ALOS nights']) AS label,
        unnest([
            coalesce(units[1], 'n/a') || if(period = 'this', '', ' (' || coalesce(revenue_change, 'n/a') || ')'),
            occupancy, units[2], units[3], bookings, alos
        ]) AS cell
    FROM ${printed_figures}
), lines AS (
    SELECT
        property_id,
        10 + line_no AS line_no,
        label || ' | ' || string_agg(coalesce(cell, 'n/a'), ' | ' ORDER BY place) AS line
    FROM cells
    GROUP BY property_id, line_no, label
    UNION ALL
    SELECT
        property_id,
        unnest([1, 2, 3, 4, 20, 21, 40, 41]),
        unnest([
            concat('Property: ', name, ', ', location), 'Month: February 2025', '',
            'Metric | This | Prev month (Δ) | Last year (Δ)', '', 'Source mix (revenue):', '',
                'Write the 3 paragraphs now.'
        ])
    FROM ${printed_figures}
    WHERE period = 'this'
    UNION ALL
    SELECT
        property_id,
        30 + position,
        '  ' || source || ': ' || coalesce(symbol || format('{:,}', round(revenue)::BIGINT), 'n/a')
    FROM ${printed_figures}
    JOIN ${top_sources} USING (property_id)
    WHERE period = 'this' AND month = '2025-02-01'
)
SELECT property_id, string_agg(line, chr(10) ORDER BY line_no) AS digest FROM lines GROUP BY ALL

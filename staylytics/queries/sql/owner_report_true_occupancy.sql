SELECT report.* REPLACE (coalesce(true_occupancy, '—') AS occupancy)
FROM ${owner_report} AS report
JOIN ${printed_figures} USING (property_id)
WHERE period = 'this'

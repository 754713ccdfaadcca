SELECT
    property_id,
    report_key,
    (SELECT count(*) FROM ${pnl_statement} WHERE property_id = report.property_id AND month = report.month
        AND layout = 'report')::INT
        AS statement_lines,
    (SELECT count(*) FROM ${revenue_trend} WHERE property_id = report.property_id)::INT AS trend_months,
    (SELECT count(*) FROM ${ranked_sources} WHERE property_id = report.property_id AND month = report.month)::INT
        AS sources,
    (SELECT count(*) FROM ${attach_commentary} WHERE property_id = report.property_id)::INT AS paragraphs
FROM ${report_candidates} AS report

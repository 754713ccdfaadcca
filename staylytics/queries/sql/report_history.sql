SELECT
    property_id,
    month,
    row_number() OVER (PARTITION BY property_id ORDER BY month DESC)::INT AS position,
    strftime(month, '%B %Y') AS month_label,
    pdf_url,
    emailed_at,
    coalesce(pdf_url, '') <> '' AS available
FROM monthly_reports
WHERE property_id IS NOT NULL
QUALIFY position <= 24

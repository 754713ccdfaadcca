-- Casting to eight places first removes float noise, so that half a cent rounds as it should.
SELECT
    property_id,
    month,
    row_number() OVER (PARTITION BY property_id, month ORDER BY revenue DESC NULLS LAST, source)::INT AS position,
    source,
    revenue,
    nights
FROM (SELECT * REPLACE (revenue::DECIMAL(30, 8)::DECIMAL(22, 2) AS revenue) FROM ${monthly_source_mix})

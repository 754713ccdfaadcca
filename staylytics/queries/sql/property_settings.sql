SELECT *, total_units IS DISTINCT FROM active_units AS units_differ
FROM (
    SELECT
        id AS property_id,
        row_number() OVER (ORDER BY name, id) AS position,
        name, location, currency, mgmt_fee_pct, cleaning_fee_per_turnover, linen_fee_per_turnover, total_units, active,
        (SELECT count(*) FROM rental_units AS units WHERE units.property_id = properties.id AND units.active)
            AS active_units
    FROM rental_properties AS properties
)

SELECT
    email,
    property_id,
    name AS property_name,
    location,
    currency,
    mgmt_fee_pct,
    bool_or(bool_or(coalesce(is_admin, false))) OVER (PARTITION BY email) AS is_admin,
    row_number() OVER (PARTITION BY email ORDER BY name, property_id)::INT AS position
FROM owner_access
JOIN portal_users ON id = user_id AND email IS NOT NULL
JOIN ${managed} USING (property_id)
GROUP BY email, property_id, name, location, currency, mgmt_fee_pct

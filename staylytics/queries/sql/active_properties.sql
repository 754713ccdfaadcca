SELECT property_id, external_id, name, location, owner_name, owner_email, currency, mgmt_fee_pct
FROM ${managed}

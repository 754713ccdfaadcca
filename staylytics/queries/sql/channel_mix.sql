SELECT * EXCLUDE (to_date) FROM ${channel_shares} WHERE NOT to_date

SELECT * EXCLUDE (to_date) FROM ${channel_shares} WHERE to_date

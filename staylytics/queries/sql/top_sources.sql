SELECT * FROM ${ranked_sources} WHERE position <= 5

SELECT booked_next_90 FROM ${portfolio_headline} WHERE scope = 'all'

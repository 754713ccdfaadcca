SELECT revenue_mtd, bookings_mtd FROM ${portfolio_headline} WHERE scope = 'all'

SELECT ota_leakage FROM ${portfolio_headline} WHERE scope = 'all'

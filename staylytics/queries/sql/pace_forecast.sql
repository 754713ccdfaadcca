SELECT pace_forecast FROM ${portfolio_headline} WHERE scope = 'all'

SELECT month_start, ticker, monthly_return, volatility
FROM fact_market_monthly
WHERE ticker IN ('ZQRI11.SA', '^ZQBX')

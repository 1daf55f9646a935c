SELECT ticker, month AS month_start,
    last(close ORDER BY date, quote_id, position) AS month_close,
    product(1 + daily_return ORDER BY date, quote_id, position) - 1 AS monthly_return,
    stddev_samp(daily_return) AS volatility
FROM silver_market_daily
GROUP BY ticker, month

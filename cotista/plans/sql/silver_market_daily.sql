SELECT *,
    close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date, quote_id, position), 0) - 1
        AS daily_return
FROM read_market_prices
WHERE ticker IS NOT NULL

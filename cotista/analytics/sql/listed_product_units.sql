WITH closes AS (
    SELECT ticker, date AS price_date, last(close ORDER BY quote_id, position) AS close
    FROM read_market_prices
    WHERE close > 0
    GROUP BY ticker, date
), movements AS (
    SELECT transaction_id, customer_id, ticker, transaction_date, net_flow_amount
    FROM usable_transactions
    JOIN internal_funds USING (fund_key)
    WHERE ticker IS NOT NULL
)
SELECT movements.*, price_date, close, net_flow_amount / close AS units
FROM movements
ASOF LEFT JOIN closes ON movements.ticker = closes.ticker AND transaction_date >= price_date

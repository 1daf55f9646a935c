WITH long AS (
    SELECT quote_id, quote_time, generate_subscripts(closes, 1) AS position,
        unnest(closes).ticker AS ticker, unnest(closes).adj_close AS close
    FROM market_quotes
    UNION ALL
    SELECT quote_id, quote_time, 1, 'ZQRI11.SA', single_close
    FROM market_quotes
    WHERE closes IS NULL
)
SELECT quote_id, position::INTEGER AS position,
    try_cast(regexp_extract(quote_time, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
    ticker, close, date_trunc('month', date)::DATE AS month
FROM long
WHERE isfinite(close) AND year(date) BETWEEN 2021 AND 2026

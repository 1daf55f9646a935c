WITH prices AS (
    SELECT fund_cnpj, date, share_value,
        max(share_value) OVER (PARTITION BY fund_cnpj ORDER BY date) AS high
    FROM current_fund_days
    WHERE share_value > 0
), troughs AS (
    SELECT fund_cnpj, date AS trough, high AS peak, share_value / high - 1 AS max_drawdown
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY fund_cnpj ORDER BY max_drawdown, date) = 1
)
SELECT fund_cnpj, max_drawdown,
    min(date) FILTER (max_drawdown < 0 AND share_value = peak) AS peak_date,
    min(trough) FILTER (max_drawdown < 0) AS trough_date,
    min(date) FILTER (max_drawdown < 0 AND date > trough AND share_value >= peak) AS recovery_date
FROM troughs
JOIN prices USING (fund_cnpj)
GROUP BY fund_cnpj, max_drawdown

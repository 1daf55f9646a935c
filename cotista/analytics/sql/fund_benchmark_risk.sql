WITH months AS (
    SELECT fund_cnpj, fund.monthly_return AS r, market.monthly_return AS b,
        selic_monthly_pct / 100 AS s
    FROM fact_public_fund_monthly AS fund
    JOIN fact_market_monthly AS market USING (month_start)
    JOIN fact_macro_monthly USING (month_start)
    WHERE ticker = '^ZQBX' AND r IS NOT NULL AND b IS NOT NULL AND selic_monthly_pct <> 0
)
SELECT fund_cnpj, count(*) AS months_count,
    covar_samp(r, b) / nullif(var_samp(b), 0) AS beta,
    stddev_samp(r - b) AS tracking_error,
    avg(r - s) / nullif(stddev_samp(r - s), 0) AS sharpe_ratio
FROM months
GROUP BY fund_cnpj
HAVING count(*) >= 6

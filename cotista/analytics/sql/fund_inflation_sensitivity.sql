SELECT fund_cnpj,
    count(*) AS months_count,
    count(*) FILTER (monthly_return > ipca_monthly_pct / 100) AS months_above_inflation,
    product(1 + monthly_return) / nullif(product(1 + ipca_monthly_pct / 100), 0) - 1 AS real_return,
    CASE
        WHEN count(*) >= 3 AND count(DISTINCT monthly_return) > 1
            AND count(DISTINCT ipca_monthly_pct) > 1
        THEN corr(monthly_return, ipca_monthly_pct / 100)
    END AS correlation
FROM ipca_vs_fund_returns
WHERE monthly_return IS NOT NULL AND ipca_monthly_pct IS NOT NULL
GROUP BY fund_cnpj

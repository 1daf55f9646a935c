SELECT month AS month_start,
    coalesce(sum(selic_daily_pct), 0) AS selic_monthly_pct,
    last(ipca_monthly_pct ORDER BY date) FILTER (ipca_monthly_pct IS NOT NULL) AS ipca_monthly_pct
FROM silver_macro_daily
GROUP BY month

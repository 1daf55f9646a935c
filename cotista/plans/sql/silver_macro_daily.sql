SELECT date, selic.value AS selic_daily_pct, ipca.value AS ipca_monthly_pct,
    date_trunc('month', date)::DATE AS month
FROM (SELECT * FROM read_indicator_series WHERE indicator = 'selic_daily_pct') AS selic
FULL JOIN (SELECT * FROM read_indicator_series WHERE indicator = 'ipca_monthly_pct') AS ipca
    USING (date)

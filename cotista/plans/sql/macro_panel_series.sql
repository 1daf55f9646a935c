SELECT month_start, selic_monthly_pct, renda_fixa_net_flow, ipca_monthly_pct, avg_public_fund_return
FROM gold_macro_funds_monthly
WHERE month_start BETWEEN DATE '2021-03-15' AND DATE '2026-11-01'

SELECT row_number() OVER (ORDER BY net_worth DESC NULLS LAST, fund_cnpj, month_start) AS position,
    month_start, fund_cnpj, public_fund_name,
    net_worth, monthly_net_flow, monthly_return, volatility
FROM fact_public_fund_monthly
WHERE month_start BETWEEN DATE '2021-03-15' AND DATE '2026-11-01'

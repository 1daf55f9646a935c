SELECT row_number() OVER (ORDER BY return_risk_ratio DESC NULLS LAST, fund_cnpj) AS position,
    fund_cnpj, public_fund_name, accumulated_return, avg_daily_volatility, return_risk_ratio,
    last_net_worth
FROM gold_risk_return
QUALIFY position <= 15

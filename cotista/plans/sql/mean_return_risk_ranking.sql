SELECT row_number() OVER (ORDER BY return_risk_ratio DESC NULLS LAST, fund_cnpj) AS position, *
FROM (
    SELECT fund_cnpj, public_fund_name, avg_monthly_return, avg_daily_volatility,
        avg_monthly_return / nullif(avg_daily_volatility, 0) AS return_risk_ratio
    FROM gold_risk_return
)

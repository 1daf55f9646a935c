SELECT row_number() OVER (ORDER BY accumulated_return DESC, fund_cnpj) AS position,
    fund_cnpj, public_fund_name, accumulated_return
FROM gold_risk_return
QUALIFY position <= 10

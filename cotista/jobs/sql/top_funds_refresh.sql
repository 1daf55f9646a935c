SELECT * FROM gold_risk_return WHERE fund_cnpj IN (SELECT fund_cnpj FROM select_top_funds)

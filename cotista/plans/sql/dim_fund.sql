SELECT fund_key, fund_name, fund_type, risk_bucket FROM internal_funds

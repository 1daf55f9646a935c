SELECT month_start, fund_cnpj, public_fund_name, ipca_monthly_pct, monthly_return
FROM fact_public_fund_monthly
JOIN fact_macro_monthly USING (month_start)

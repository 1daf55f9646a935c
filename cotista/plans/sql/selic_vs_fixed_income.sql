SELECT month_start, selic_monthly_pct, net_flow AS renda_fixa_net_flow
FROM flows_by_fund_type
JOIN fact_macro_monthly USING (month_start)
WHERE fund_type = 'Renda Fixa'

SELECT 'net_worth_history' AS analysis, count(*) AS row_count, sum(net_worth)::DOUBLE AS total
FROM net_worth_history
UNION ALL SELECT 'accumulated_return_ranking', count(*), sum(accumulated_return)
FROM accumulated_return_ranking
UNION ALL SELECT 'flows_by_fund_type', count(*), sum(net_flow) FROM flows_by_fund_type
UNION ALL SELECT 'applications_by_profile', count(*), sum(applications) FROM applications_by_profile
UNION ALL SELECT 'applications_by_city', count(*), sum(net_flow) FROM applications_by_city
UNION ALL SELECT 'selic_vs_fixed_income', count(*), sum(renda_fixa_net_flow)
FROM selic_vs_fixed_income
UNION ALL SELECT 'ipca_vs_fund_returns', count(*), sum(monthly_return) FROM ipca_vs_fund_returns
UNION ALL SELECT 'market_vs_benchmark', count(*), sum(monthly_return) FROM market_vs_benchmark
UNION ALL SELECT 'mean_return_risk_ranking', count(*), sum(avg_monthly_return)
FROM mean_return_risk_ranking

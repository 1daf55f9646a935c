SELECT fund_cnpj, public_fund_name,
    avg(monthly_return) AS avg_monthly_return,
    coalesce(product(1 + monthly_return ORDER BY month_start) - 1, 0) AS accumulated_return,
    avg(volatility) AS avg_daily_volatility,
    last(net_worth ORDER BY month_start) FILTER (net_worth IS NOT NULL) AS last_net_worth,
    sum(monthly_net_flow)::DECIMAL(20, 2) AS total_net_flow,
    count(*) AS months_count,
    accumulated_return / nullif(avg_daily_volatility, 0) AS return_risk_ratio
FROM fact_public_fund_monthly
GROUP BY fund_cnpj, public_fund_name
